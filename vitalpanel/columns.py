"""Column names and constants shared across the library."""

# Maps source CSV headers, in file order, to column names.
SOURCE_HEADERS = {
    "Year": "data_year",
    "Race": "race",
    "Sex": "sex",
    "Average Life Expectancy (Years)": "life_expectancy",
    "Age-adjusted Death Rate": "death_rate",
}

SOURCE_COLUMNS = tuple(SOURCE_HEADERS.values())
MEASURE_COLUMNS = ("life_expectancy", "death_rate")
CATEGORY_COLUMNS = ("race", "sex")
COHORT_COLUMNS = ("data_year", *CATEGORY_COLUMNS)

# Default random seed for splitting, sampling and resampling.
SEED = 42
