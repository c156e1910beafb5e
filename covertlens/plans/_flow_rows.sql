-- Flow rows with their class from the capture file name; features harmonised.
SELECT
    flow_id AS record_id,
    CASE WHEN isnan(PacketLengthMean) THEN NULL ELSE PacketLengthMean END AS vol_primary,
    CASE WHEN isnan(PacketLengthMedian) THEN NULL ELSE PacketLengthMedian END AS vol_secondary,
    CAST(FlowBytesSent AS DOUBLE) AS vol_total,
    CASE WHEN isnan(PacketLengthCoefficientofVariation) THEN NULL ELSE PacketLengthCoefficientofVariation END AS rand_entropy,
    CASE WHEN NOT isnan(PacketLengthVariance) AND PacketLengthVariance > -1 THEN ln(1.0 + PacketLengthVariance) END AS rand_dispersion,
    CAST(PacketLengthMode AS DOUBLE) AS struct_segments,
    CASE WHEN isnan(PacketLengthStandardDeviation) THEN NULL ELSE PacketLengthStandardDeviation END AS struct_max_segment,
    CASE WHEN isnan(PacketTimeMean) THEN NULL ELSE PacketTimeMean END AS time_central,
    CASE WHEN isnan(PacketTimeStandardDeviation) THEN NULL ELSE PacketTimeStandardDeviation END AS time_dispersion,
    CASE WHEN isnan(PacketTimeSkewFromMedian) THEN NULL ELSE PacketTimeSkewFromMedian END AS time_skew,
    CASE WHEN isnan(FlowSentRate) THEN NULL ELSE FlowSentRate END AS disp_uniqueness,
    CASE WHEN flow_class = 'malicious' THEN 1 ELSE 0 END AS y,
    flow_class,
    SourceIP, DestinationIP, SourcePort, DestinationPort, TimeStamp
FROM (
    SELECT *,
        CASE string_split(capture_file, '/')[-1]
            WHEN 'l2-benign.csv' THEN 'benign'
            WHEN 'l2-malicious.csv' THEN 'malicious'
            WHEN 'l1-nondoh.csv' THEN 'nondoh'
            WHEN 'l1-doh.csv' THEN 'doh' END AS flow_class
    FROM doh_flows
)
