SELECT unnest(['year', 'death_rate', 'sex_code', 'race_code', 'intercept']) AS term,
       unnest(list_append(coefficients, intercept)) AS coefficient
FROM {fitted_model}
