-- The (chart, value) rows that the enclosing statement names charts, each with its bin.
WITH layouts AS (
    SELECT chart, min(value) AS lowest, max(value) - lowest AS spread,
           quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
           ceil(greatest(log2(count(*)) + 1, if(iqr < 1e-9, 0, spread * cbrt(count(*)) / (2 * iqr))) - 1e-9) AS bins,
           if(spread < 1e-9, 0, spread / bins) AS width
    FROM charts
    GROUP BY chart
)
SELECT charts.*, if(width = 0, 0, least(floor((value - lowest) / width + 1e-9), bins - 1))::BIGINT AS bin_no,
       lowest + bin_no * width AS bin_start, bin_start + width AS bin_end
FROM charts JOIN layouts USING (chart)
