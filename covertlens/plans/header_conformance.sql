-- Header line of each capture file against the expected column list.
WITH e AS (
    SELECT *,
        CASE dataset
            WHEN 'lexical' THEN 'timestamp,FQDN_count,subdomain_length,upper,lower,numeric,entropy,special,labels,labels_max,labels_average,longest_word,sld,len,subdomain'
            WHEN 'flow' THEN 'SourceIP,DestinationIP,SourcePort,DestinationPort,TimeStamp,Duration,FlowBytesSent,FlowSentRate,FlowBytesReceived,FlowReceivedRate,PacketLengthVariance,PacketLengthStandardDeviation,PacketLengthMean,PacketLengthMedian,PacketLengthMode,PacketLengthSkewFromMedian,PacketLengthSkewFromMode,PacketLengthCoefficientofVariation,PacketTimeVariance,PacketTimeStandardDeviation,PacketTimeMean,PacketTimeMedian,PacketTimeMode,PacketTimeSkewFromMedian,PacketTimeSkewFromMode,PacketTimeCoefficientofVariation,ResponseTimeTimeVariance,ResponseTimeTimeStandardDeviation,ResponseTimeTimeMean,ResponseTimeTimeMedian,ResponseTimeTimeMode,ResponseTimeTimeSkewFromMedian,ResponseTimeTimeSkewFromMode,ResponseTimeTimeCoefficientofVariation,Label'
        END AS expected,
        regexp_replace(regexp_replace(header, '^' || chr(65279), ''), chr(13) || '$', '') AS clean
    FROM capture_files
)
SELECT file_path, dataset,
    CAST(len(string_split(clean, ',')) AS INTEGER) AS n_fields,
    CASE WHEN header = expected THEN 'ok'
         WHEN starts_with(header, chr(65279)) THEN 'byte_order_mark'
         WHEN ends_with(header, chr(13)) THEN 'carriage_return'
         WHEN string_split(clean, ',')[1] = 'Unnamed: 0' THEN 'index_column'
         WHEN len(string_split(clean, ',')) < len(string_split(expected, ',')) THEN 'missing_columns'
         ELSE 'other' END AS issue
FROM e
