import datetime as dt
import os
import sys
import tempfile
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(REPO))
# Python workers start from the JVM's environment; they need the package too.
os.environ["PYTHONPATH"] = os.pathsep.join([str(REPO), os.environ.get("PYTHONPATH", "")])

from ledger_recon.schemas import TABLES
from ledger_recon.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledger-recon-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


LOADED = dt.datetime(2024, 5, 1, 10, 0, 0)


def make_rows(spark, table, rows, filer="27AAAAA0000A1Z5", period="042023"):
    """A small table of ``table``'s layout; unspecified columns are null."""
    schema = TABLES[table]
    out = []
    for i, r in enumerate(rows):
        base = {"line_id": r.get("line_id", i + 1), "filer_gstin": filer, "return_period": period,
                "src_file": r.get("src_file", f"{table}.xlsx"), "row_no": r.get("row_no", i + 1),
                "loaded_at": r.get("loaded_at", LOADED)}
        base.update(r)
        out.append(tuple(base.get(f.name) for f in schema.fields))
    return spark.createDataFrame(out, schema)
