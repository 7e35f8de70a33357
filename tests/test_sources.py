import json

from tidemark.operators import catalog as C
from tidemark.operators import roster as RO
from tidemark.sources.files import read_catalog_files, read_roster_json, read_roster_json_lines


def test_roster_array_keeps_order_and_odd_elements(spark, tmp_path):
    # made-up roster as the service would deliver it
    roster = [
        {"user": {"id": 7, "first_name": "Ann", "last_name": None, "created_at": "2023-01-02T03:04:05Z"}},
        {"user": {"id": None, "first_name": "Nobody"}},
        {"user": {"id": 7, "first_name": "Ann", "last_name": "Again"}},
        {"user": {"id": 3, "first_name": "Bo", "last_name": "Ek"}},
    ]
    path = tmp_path / "userData.json"
    path.write_text(json.dumps(roster))
    people = read_roster_json(spark, str(path), "acme")
    rows = people.orderBy("roster_pos").collect()
    assert [r.user.id for r in rows] == [7, None, 7, 3]
    assert str(rows[0].user.created_at) == "2023-01-02 03:04:05"
    intake = {r.user_id: (r.user_pos, r.full_name) for r in RO.roster_intake(people).collect()}
    assert intake == {7: (0, "Ann"), 3: (1, "Bo Ek")}


def test_roster_json_lines(spark, tmp_path):
    path = tmp_path / "roster.jsonl"
    path.write_text("\n".join(json.dumps({"roster_pos": i, "user": {"id": 10 + i}}) for i in range(3)))
    assert [r.user.id for r in read_roster_json_lines(spark, str(path), "acme").orderBy("roster_pos").collect()] == [10, 11, 12]


def test_catalog_files_feed_the_catalog_operators(spark, tmp_path):
    folder = tmp_path / "projects"
    folder.mkdir()
    (folder / "projectData.json").write_text('[{"project":{"id":1,"name":"Atlas","active":true}}]')
    docs = read_catalog_files(spark, str(folder), "acme", "projects")
    recs = C.dimension_latest_records(docs).collect()
    assert [(r.record_id, r.name, r.active) for r in recs] == [(1, "Atlas", True)]
