"""Layer writers produce one folder per data set (and split) with the expected columns."""

import os
import tempfile

from fleetlife.plans import labelling


def test_labelled_layer_drops_empty_columns(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="labelled-")
    labelling.write_labelled(spark, tables, out)
    folders = sorted(os.listdir(out))
    assert folders and all(f.startswith("dataset=") for f in folders)
    some = os.path.join(out, folders[0], sorted(os.listdir(os.path.join(out, folders[0])))[0])
    cols = spark.read.parquet(some).columns
    assert "rul" in cols and "sensor_26" not in cols
    counts = labelling.labelled_counts(spark, tables).collect()
    assert sum(r.n_readings for r in counts) == labelling.load_dataset(spark, tables).count()
