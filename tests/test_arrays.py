"""One JSON array is read by several tasks, with every element whole and in place."""

import json
import random

import pytest

from tidemark.operators import catalog as C
from tidemark.sources.arrays import read_json_array
from tidemark.sources.files import read_catalog_elements, read_catalog_files, read_roster_json


@pytest.fixture
def small_ranges(spark):
    """Byte ranges of a few hundred bytes, so that small files are cut too."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    for n, size in zip(names, ("300", "0")):
        spark.conf.set(n, size)
    yield
    for n, value in before.items():
        spark.conf.set(n, value)


#: Made-up texts that look like borders of elements, strings or escapes.
TRAPS = ["a,b", '"', "\\", '\\",', "]},{", "[[[", "}}}", "", "é,漢字", 'x\\\\"', "line\nbreak,", '","', " ,"]


def made_up(rnd, depth=0):
    kind = rnd.randrange(8 if depth < 4 else 5)
    if kind < 3:
        return "".join(rnd.choices(TRAPS, k=rnd.randrange(4)))
    if kind == 3:
        return rnd.choice([None, True, False, 0, -1.5, 12345678901])
    if kind == 4:
        return rnd.choice([[], {}])
    values = [made_up(rnd, depth + 1) for _ in range(rnd.randrange(5))]
    return values if kind == 5 else {f"k{i}{rnd.choice(TRAPS)}": v for i, v in enumerate(values)}


def read(spark, path):
    rows = read_json_array(spark, str(path)).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(len(rows)))
    return [json.loads(r.element) for r in rows]


@pytest.mark.parametrize("seed", range(3))
def test_random_arrays_come_back_whole(spark, tmp_path, small_ranges, seed):
    rnd = random.Random(seed)
    values = [made_up(rnd) for _ in range(300)] + ["long, " * 500]
    path = tmp_path / "array.json"
    path.write_text(json.dumps(values, ensure_ascii=bool(seed % 2), indent=[None, 2, None][seed]), encoding="utf-8")
    assert spark.read.option("lineSep", ",").text(str(path)).rdd.getNumPartitions() > 5
    assert read(spark, path) == values


@pytest.mark.parametrize("text", ["[]", " [ \n] ", "[1]", "[null]", '[""]', "[[],[]]", '[",]"]\n'])
def test_small_arrays(spark, tmp_path, text):
    path = tmp_path / "array.json"
    path.write_text(text)
    assert read(spark, path) == json.loads(text)


@pytest.mark.parametrize(
    "text",
    ['[{"user":{"id":1}},{"user":{"id":2}}', '[{"user":{"id":1}},', '[{"a":"b', '{"message":"busy"}', '{"a":1,"b":2}', "[1,]",
     "[1,,2]", "[1],2", "[1] 2", "5", "[1,2]]", "[tru]", "<html>a,b</html>"],
)
def test_anything_but_a_whole_array_stops_the_job(spark, tmp_path, text):
    path = tmp_path / "array.json"
    path.write_text(text)
    with pytest.raises(Exception, match="not a whole JSON array"):
        read_json_array(spark, str(path)).collect()


def test_large_roster_keeps_positions(spark, tmp_path, small_ranges):
    # made-up roster with odd names, a null id and an element that is no user
    roster = [{"user": {"id": i, "first_name": TRAPS[i % len(TRAPS)], "last_name": None}} for i in range(200)]
    roster[50], roster[51]["user"]["id"] = None, None
    path = tmp_path / "userData.json"
    path.write_text(json.dumps(roster))
    rows = read_roster_json(spark, str(path), "acme", large=True).orderBy("roster_pos").collect()
    assert [r.roster_pos for r in rows] == list(range(200))
    assert rows[50].user is None
    assert [(r.user.id, r.user.first_name) for r in rows if r.user] == [
        (e["user"]["id"], e["user"]["first_name"]) for e in roster if e
    ]


def test_large_catalogs_scan_like_small_ones(spark, tmp_path, small_ranges):
    folder = tmp_path / "projects"
    folder.mkdir()
    for f in range(2):
        records = [{"project": {"id": i, "name": TRAPS[(i + f) % len(TRAPS)], "active": i % 2 == 0}} for i in range(90)]
        (folder / f"{f}.json").write_text(json.dumps([*records, {"a": 1, "b": 2}, 7]))
    whole = C.dimension_scan(read_catalog_files(spark, str(folder), "acme", "projects"))
    split = C.scanned_elements(read_catalog_elements(spark, str(folder), "acme", "projects"))
    assert split.dtypes == whole.dtypes
    assert sorted(map(str, split.collect())) == sorted(map(str, whole.collect())) and whole.count() == 184
