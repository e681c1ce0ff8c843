"""Fixture that loads the sample corpus."""

import pandas as pd
import pytest


@pytest.fixture(scope="session")
def documents(medium_data: str) -> pd.DataFrame:
    return pd.read_parquet(f"{medium_data}/documents.parquet").set_index(
        "doc_id", drop=False
    )
