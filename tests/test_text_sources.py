"""Positional reading files and truth files parse into the table layouts."""

import os
import tempfile

from fleetlife.sources.text import read_reading_lines, read_truth_file, read_layer, write_layer
from fleetlife.sources.truth import parse_truth_lines


def test_reading_lines_keep_positions_and_pad_short_lines(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    path = os.path.join(folder, "train_DS09.txt")
    # made-up reading lines: a full line with a trailing space, and a short line
    full = "7 1 0.0023 0.0003 100.0 " + " ".join(f"{500 + i}.5" for i in range(21)) + " "
    short = "7 2 0.0010 0.0002 100.0 518.67 641.82"
    with open(path, "w") as fh:
        fh.write(full + "\n" + short + "\n")
    rows = sorted(read_reading_lines(spark, path, "DS09", "train", 99).collect(), key=lambda r: r.time_cycles)
    assert [(r.engine_id, r.time_cycles, r.dataset, r.split, r.batch_id) for r in rows] == [(7, 1, "DS09", "train", 99), (7, 2, "DS09", "train", 99)]
    assert rows[0].sensor_21 == 520.5 and rows[0].sensor_22 is None
    assert rows[1].sensor_2 == 641.82 and rows[1].sensor_3 is None
    assert rows[0].received_at is not None


def test_truth_file_lines_are_numbered_and_parsed(spark):
    folder = tempfile.mkdtemp(prefix="truth-")
    path = os.path.join(folder, "RUL_DS09.txt")
    # made-up truth file: values followed by a space, ending with an empty line
    with open(path, "w") as fh:
        fh.write("112 \n98 \n69 \n")
    lines = read_truth_file(spark, path, 5)
    assert [(r.line_no, r.raw_line) for r in lines.orderBy("line_no").collect()] == [(1, "112 "), (2, "98 "), (3, "69 "), (4, "")]
    parsed, quarantined = parse_truth_lines(lines)
    assert sorted((r.line_no, r.truth_rul) for r in parsed.collect()) == [(1, 112), (2, 98), (3, 69)]
    assert quarantined.count() == 0


def test_layer_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="layer-")
    df = spark.createDataFrame([(1, 2.5), (2, None)], "engine_id long, sensor_2 double")
    for fmt in ("parquet", "csv"):
        write_layer(df, os.path.join(folder, fmt), fmt)
        back = read_layer(spark, os.path.join(folder, fmt), fmt)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
