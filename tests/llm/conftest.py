import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

# Output and intermediate column names used by the operators, plus one name that requires quoting.
CONFLICTING_COLUMNS = (
    "score lang_pred fingerprint component_id passages spans shard slot row rank block place start end "
    "source_id candidates token_ids item_id group part count root total a.b"
).split()


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents DataFrame from texts, with sequential IDs from 0 unless ``ids`` is given."""

    def make_documents(texts, ids=None, **columns):
        ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
        string_columns = {
            name: pa.array(values, pa.string())
            for name, values in {"text": texts, **columns}.items()
        }
        return spark.createDataFrame(
            pa.table({"doc_id": ids, **string_columns})
        ).repartition(3)

    return make_documents


@pytest.fixture(scope="session")
def with_clashing_columns():
    return lambda df: df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sample(corpus_dir):
    """Read a sample table as a list of dictionaries."""
    return lambda name: pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()
