-- Position of every unified feature in schema order.
SELECT * FROM (VALUES ('vol_primary', 0), ('vol_secondary', 1), ('vol_total', 2), ('rand_entropy', 3),
    ('rand_dispersion', 4), ('struct_segments', 5), ('struct_max_segment', 6), ('time_central', 7),
    ('time_dispersion', 8), ('time_skew', 9), ('disp_uniqueness', 10)) t(feature, pos)
