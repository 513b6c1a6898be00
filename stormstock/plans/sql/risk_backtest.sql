SELECT
    risk_band,
    highest_severity_rank,
    count(*) AS case_count,
    count(*) FILTER (ran_out) AS stockout_count,
    stockout_count / case_count AS stockout_rate,
    avg(risk_score) AS mean_risk_score
FROM (${backtest_cases})
GROUP BY risk_band, highest_severity_rank
