-- One row per feature row and model input, with the input's range over calibration.
-- uses: series_features, model_inputs
WITH cells AS (
    UNPIVOT (
        SELECT offer_code, slot, period_type, COLUMNS('_lag_|_mean_|day|weekend')::DOUBLE
        FROM series_features
    ) ON COLUMNS(* EXCLUDE (offer_code, slot, period_type)) INTO NAME feature VALUE x
)
SELECT *,
    min(x) FILTER (period_type = 'calibration') OVER w AS low,
    max(x) FILTER (period_type = 'calibration') OVER w AS high
FROM cells
JOIN model_inputs USING (feature)
WINDOW w AS (PARTITION BY offer_code, feature)
