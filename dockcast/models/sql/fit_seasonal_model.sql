WITH points AS (
    SELECT *, sin(2 * pi() * week / 52) AS wave FROM $current_forecasts
), fits AS (
    SELECT warehouse, count(*) AS n_weeks, regr_intercept(forecast, wave) AS base,
       regr_slope(forecast, wave) AS amplitude
    FROM points
    GROUP BY warehouse
    HAVING count(DISTINCT (week % 52 + 52) % 52) >= 10
)
SELECT warehouse, n_weeks, base, amplitude,
       sqrt(sum((forecast - base - amplitude * wave) ** 2) / (n_weeks - 2)) AS noise_sd
FROM points JOIN fits USING (warehouse)
GROUP BY warehouse, n_weeks, base, amplitude
