"""Samples, estimates and models are independent of row order, file layout and duplicate rows."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from starload.catalog import jobs
from starload.plain_sql import has_statement
from starload.session import concurrently
from tests.building import LANDED_TABLES
from tests.comparing import assert_same_rows

JOBS = jobs()

# Quantile sketches guarantee an error bound, but not a deterministic value within it.
DETERMINISTIC_JOBS = [
    name for name in JOBS if not has_statement(name) and "quantiles" not in name
]


@pytest.fixture(scope="module")
def scrambled_dir(sample_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("scrambled")
    rng = np.random.default_rng(3)
    for spec in LANDED_TABLES:
        table = pq.read_table(f"{sample_dir}/{spec.name}.parquet")
        num_copies = 2 if "seq" in spec.columns else 1
        shuffled_indices = rng.permutation(np.repeat(np.arange(len(table)), num_copies))
        (output_dir / f"{spec.name}.parquet").mkdir()
        for i, indices in enumerate(np.array_split(shuffled_indices, 5)):
            pq.write_table(
                table.take(indices), output_dir / f"{spec.name}.parquet/{i}.parquet"
            )
    return str(output_dir)


@pytest.mark.parametrize("name", DETERMINISTIC_JOBS)
def test_result_is_independent_of_input_layout(spark, sample_dir, scrambled_dir, name):
    def run_job(data_dir: str):
        return JOBS[name](spark, data_dir).drop("feed_rows").toArrow()

    assert_same_rows(*concurrently(spark, run_job, [scrambled_dir, sample_dir]))
