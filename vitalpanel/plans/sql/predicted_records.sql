-- The usable records with the elastic net's prediction and residual.
SELECT *,
       intercept + list_dot_product(
           coefficients, [norm_year, norm_death_rate, norm_sex_code, norm_race_code]
       ) AS prediction,
       label - prediction AS residual
FROM (
    SELECT *, (SELECT coefficients FROM {fitted_model}) AS coefficients,
           (SELECT intercept FROM {fitted_model}) AS intercept
    FROM {usable_records}
)
