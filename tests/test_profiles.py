"""Running sensor profiles against pandas, delivered at once and file by file."""

import numpy as np
from pyspark.sql import functions as F

from fleetlife.plans import profiles


def test_profiles_follow_deliveries(spark, data_dir, tmp_path):
    lines = spark.read.parquet(f"{data_dir}/odd/engine_readings.parquet").where("split = 'train' AND time_cycles >= 1")
    store = str(tmp_path / "store")
    middle = lines.agg(F.percentile("batch_id", 0.5)).head()[0]
    profiles.add_files(lines.where(F.col("batch_id") <= middle), store)
    facts = profiles.add_files(lines, store)
    n = facts.count()
    assert profiles.add_files(lines, store).count() == n  # delivered again
    got = {(r.dataset, r.batch_id, r.sensor): r for r in profiles.running_profiles(facts).collect()}
    rows = lines.toPandas().sort_values("received_at", kind="stable").drop_duplicates(["dataset", "batch_id", "engine_id", "time_cycles"])
    expected = 0
    for (dataset, batch), _ in rows.groupby(["dataset", "batch_id"]):
        upto = rows[(rows.dataset == dataset) & (rows.batch_id <= batch)]
        for sensor in profiles.SENSORS:
            values = np.sort(upto[sensor][np.isfinite(upto[sensor])].to_numpy())
            if not len(values):
                continue
            expected += 1
            row = got[dataset, batch, sensor]
            assert (row["count"], row["min"], row["max"]) == (len(values), values[0], values[-1])
            for name, p in profiles.QUARTILES.items():
                low, high = np.searchsorted(values, row[name], "left"), np.searchsorted(values, row[name], "right") - 1
                assert low <= high  # the value occurs
                wanted = p * (len(values) - 1)
                assert max(low - wanted, wanted - high, 0) <= 1 + 0.01 * len(values)
    assert len(got) == expected > 0
