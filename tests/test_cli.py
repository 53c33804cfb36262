"""The command line writes a job's result where asked."""

import os
import tempfile

from chatlens.__main__ import main


def test_cli_writes_parquet_and_csv(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="chatlens-cli-")
    main(["session_counts", folder, f"{out}/counts"])
    assert spark.read.parquet(f"{out}/counts").count() == 1
    main(["offer_conversion", folder, f"{out}/offers", "--csv"])
    assert spark.read.option("header", "true").csv(f"{out}/offers").count() > 0
