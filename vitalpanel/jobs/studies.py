"""Studies of the records, each producing several tables that are committed together."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from vitalpanel.operators.approximate import sample_years
from vitalpanel.operators.cleaning import clean
from vitalpanel.operators.clipping import sigma_clip
from vitalpanel.operators.effects import area_year_effects
from vitalpanel.regression.features import prepare_features
from vitalpanel.regression.grouped import fit_per_group
from vitalpanel.regression.selection import cross_validate
from vitalpanel.regression.split import Split
from vitalpanel.sources.store import Store, Tables


def training_data(records: DataFrame) -> Tables:
    """Return train and test sets with Spark ML vectors, excluded rows, vocabulary and row counts."""
    features = prepare_features(records)
    split = Split.by_key(features.vectors())
    columns = ["record_id", "label", "features", "norm_features"]
    return {
        "train": split.train.select(*columns),
        "test": split.test.select(*columns),
        "set_aside": features.set_aside(),
        "vocabulary": features.vocabulary.table,
        "feature_counts": features.counts(),
        "split_counts": split.counts(),
    }


def clipping(records: DataFrame) -> Tables:
    """Run sigma clipping and return the iteration history and the remaining records."""
    result = sigma_clip(clean(records))
    return {"history": result.history, "remaining": result.remaining}


def effects(records: DataFrame) -> Tables:
    """Estimate the yearly trend adjusted for reporting area, and the effect of each area."""
    result = area_year_effects(clean(records))
    return {"years": result.years, "areas": result.areas}


def sample(records: DataFrame) -> Tables:
    """Draw an equal-sized sample per year and return the yearly means and the sampled records."""
    result = sample_years(clean(records))
    return {"means": result.means, "rows": result.rows}


def area_models(records: DataFrame) -> Tables:
    """Fit one model per area and return its coefficients, intercept and errors."""
    result = fit_per_group(Split.by_key(prepare_features(records).usable))
    return {"coefficients": result.coefficients, "errors": result.errors}


def tuning(records: DataFrame) -> Tables:
    """Cross-validate each hyperparameter setting; return the errors, best model and vocabulary."""
    features = prepare_features(records)
    result = cross_validate(Split.by_key(features.usable))
    return {
        "scores": result.scores,
        "coefficients": result.model.terms(records.sparkSession),
        "vocabulary": features.vocabulary.table,
    }


STUDIES: dict[str, Callable[[DataFrame], Tables]] = {
    study.__name__: study
    for study in (training_data, clipping, effects, sample, area_models, tuning)
}


def run_study(name: str, records: DataFrame, output_path: str) -> Tables:
    """Run a study, write its tables in a single commit, and read them back from the store."""
    tables = STUDIES[name](records)
    store = Store(records.sparkSession, output_path)
    store.append(**tables)
    return {table: store.read_latest(table) for table in tables}
