from rows import d, person, run
from tidemark.plans import jobs, reports


def test_bad_roster_elements_are_quarantined_not_planned(spark, tables):
    # made-up roster: a null last name, a null id and a repeated id
    folder = tables(
        people=[person(0, "acme", 7, "Ann", None), person(1, "acme", None), person(2, "acme", 7), person(3, "acme", 3, None, None)],
        fetch_runs=[run(1, "acme", d("2024-01-30"), 2)],
    )
    q = {r.roster_pos: (r.reason, r.first_pos) for r in jobs.roster_quarantine(spark, folder).collect()}
    assert q == {1: ("null_id", None), 2: ("repeated_id", 0)}
    intake = {r.user_id: r for r in jobs.roster_intake(spark, folder).collect()}
    assert set(intake) == {7, 3}
    assert intake[7].full_name == "Ann" and intake[7].user_pos == 0
    assert intake[3].full_name is None and intake[3].user_pos == 1
    assert reports.user_day_grid(spark, folder).count() == 4
    counts = reports.roster_count(spark, folder).first()
    assert (counts.n_elements, counts.n_null_ids, counts.n_users, counts.n_repeated) == (4, 1, 2, 1)


def test_names_are_kept_exactly(spark, tables):
    # made-up names with stray spaces and case
    folder = tables(people=[person(0, "acme", 5, " ANN ", "  lee")])
    r = reports.roster_flatten(spark, folder).first()
    assert r.full_name == " ANN    lee" and r.user_key == "5"


def test_empty_roster_gives_empty_grid_and_true_verdict(spark, tables):
    folder = tables(fetch_runs=[run(1, "acme", d("2024-01-30"), 60)])
    assert reports.user_day_grid(spark, folder).count() == 0
    a = reports.run_audit(spark, folder).first()
    assert a.n_requested == 0 and a.all_ok is True and a.legacy_ok is True


def test_positions_survive_blocks(spark, tables):
    from tidemark.operators.ranking import position_within

    df = spark.createDataFrame([("a", p) for p in [5, 1, 9, 1000, 2001, 2002]] + [("b", 3)], "g string, p long")
    got = {(r.g, r.p): r.pos for r in position_within(df, ["g"], "p", "pos", block=1000).collect()}
    assert [got[("a", p)] for p in [1, 5, 9, 1000, 2001, 2002]] == [0, 1, 2, 3, 4, 5]
    assert got[("b", 3)] == 0
