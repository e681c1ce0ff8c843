-- The elastic net's coefficients and intercept.
SELECT [w1, w2, w3, w4] AS coefficients,
       label_mean - list_dot_product(coefficients, feature_means) AS intercept
FROM {elastic_net}
