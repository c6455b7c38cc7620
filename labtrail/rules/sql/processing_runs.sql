SELECT requisitionid, tokenid, username, workstation, happened_at AS started_at,
       CASE WHEN end_us < epoch_us(TIMESTAMP '10000-01-01') THEN make_timestamp(end_us::BIGINT) END AS ends_at
FROM (
    SELECT *,
           regexp_extract(status, '([0-9]+(,[0-9]+)?) timer', 1) AS written,
           try_cast(replace(written, ',', '') AS HUGEINT) AS numerator,
           try_cast('1' || repeat('0', length(split_part(written, ',', 2))) AS HUGEINT) AS denominator,
           try(epoch_us(happened_at) + numerator * 60 // denominator * 60000000) AS end_us
    FROM timed_events
    WHERE eventcategory = 'FREM' AND eventid = 'START'
    QUALIFY row_number() OVER (
        PARTITION BY requisitionid, tokenid
        ORDER BY happened_at DESC NULLS LAST, username DESC NULLS LAST, workstation DESC NULLS LAST,
                 status DESC NULLS LAST
    ) = 1
)
