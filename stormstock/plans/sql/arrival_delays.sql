WITH arrivals AS (
    SELECT
        'snapshots' AS feed,
        try_strptime(
            regexp_extract(file_name, '\A(?:alerts_)?(\d{8}T\d{6})Z\.json\z', 1), '%Y%m%dT%H%M%S'
        ) AS made_at,
        landed_at AS arrived_at
    FROM snapshot_files
    UNION ALL
    SELECT 'stock_counts', make_timestamp(epoch_us(counted_at)), received_at
    FROM (SELECT DISTINCT * FROM stock_counts)
), delays AS (
    SELECT feed, made_at::DATE AS day, (epoch_us(arrived_at) - epoch_us(made_at)) / 3600e6 AS delay
    FROM arrivals
    WHERE made_at IS NOT NULL
)
SELECT
    feed,
    day,
    count(*) AS arrival_count,
    quantile_cont(delay, 0.5) AS median_hours,
    quantile_cont(delay, 0.99) AS p99_hours,
    max(delay) AS longest_hours
FROM delays
GROUP BY feed, day
