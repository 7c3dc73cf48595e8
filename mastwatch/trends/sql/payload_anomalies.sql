WITH usual AS (
    SELECT site, tech, kpi_time, payload, median(payload) OVER same_hour AS usual_payload
    FROM site_hours WHERE payload > 0
    WINDOW same_hour AS (PARTITION BY site, tech, hour(kpi_time))
    QUALIFY count(*) OVER same_hour >= 4
)
SELECT *, (payload - usual_payload) / spread AS score
FROM (
    SELECT *,
        median(abs(payload - usual_payload)) OVER (
            PARTITION BY site, tech, hour(kpi_time)) AS spread
    FROM usual)
WHERE spread > 0 AND abs(payload - usual_payload) > 6 * spread
