"""History files as CSV: headers in any order or mis-decoded, empty files and many rows."""

import pytest

from machwatch.session import new_run_dir
from machwatch.sources import sheets


def test_files_with_other_headers_line_up(spark):
    folder = new_run_dir(spark, "test history").removeprefix("file:")  # a path with a space
    files = {
        "2024-01.csv": "Timestamp,Temperature(°C),Humidity(%),SoundLevel(dB),MachineHealth\n" + "2024-01-01 00:00:00,20,50,10,Good\n" * 20_000,
        "2024-02.csv": "MachineHealth, Timestamp ,Temperature(Â°C)\nBad,2024-02-01 00:00:00,41\n,2024-02-01 00:00:01,\n",
        "2024-03.csv": "Timestamp,Temperature(°C),Humidity(%),SoundLevel(dB),MachineHealth\n",
        "2024-04.csv": "",
    }
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    first = sheets._first_lines(spark, [f"{folder}/*.csv", f"{folder}/*.txt"])
    assert {path.rpartition("/")[2]: line for path, line in first.items()} == {
        name: text.split("\n")[0] for name, text in files.items() if text}

    rows = sheets.read_history_csv(spark, [f"{folder}/2024-*.csv", f"{folder}/*.txt"])
    assert rows.count() == 20_002
    late = rows.where("ts >= '2024-02'").orderBy("ts").select("ts", "temperature", "humidity", "health").collect()
    assert [tuple(r) for r in late] == [("2024-02-01 00:00:00", "41", None, "Bad"), ("2024-02-01 00:00:01", None, None, None)]
    assert rows.where("source_file LIKE '%2024-01.csv'").count() == 20_000
    with pytest.raises(FileNotFoundError):
        sheets.read_history_csv(spark, [f"{folder}/*.txt"])
