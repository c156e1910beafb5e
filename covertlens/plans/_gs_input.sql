-- Per-group scores for the transfer matrix (fold for cv runs, -1 for transfer runs).
SELECT * FROM gs
