WITH calls AS (
    SELECT 'labels' AS service, response_id, analyzed_at AS called_at, error_code FROM label_responses
    UNION SELECT 'sentiment', response_id, scored_at, error_code FROM sentiment_responses
),
marked AS (
    SELECT *, called_at - lag(called_at) OVER (PARTITION BY service ORDER BY called_at) > INTERVAL 30 MINUTE AS opens
    FROM calls WHERE error_code = 'unreachable'
),
periods AS (
    SELECT service, min(called_at) AS started_at, max(called_at) AS ended_at, count(*) AS n_unreachable
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY service ORDER BY called_at) AS outage FROM marked)
    GROUP BY service, outage
)
SELECT periods.*, count(*) AS n_calls
FROM periods JOIN calls USING (service) WHERE called_at BETWEEN started_at AND ended_at GROUP BY ALL
