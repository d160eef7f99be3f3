"""The replay of film changes against a plain one, row by row over whole tables."""

import os

import pytest

from ledgerlens.plans import jobs, rental
from ledgerlens.sources.tables import read_table


def plain_replay(film, inventory, film_actor, changes):
    """Apply changes one by one to lists and dictionaries."""
    films = {r.film_id: (r.title, r.category_id, r.category_name) for r in film}
    copies, cast, refused = [r.film_id for r in inventory], [(r.actor_id, r.film_id) for r in film_actor], set()
    for c in sorted(changes, key=lambda r: (r.changed_at, r.change_id)):
        row = (c.title, c.category_id, c.category_name)
        exists = c.film_id in films
        held = c.film_id in copies or any(f == c.film_id for _, f in cast)
        if c.operation == "insert" and c.film_id is not None and not exists:
            films[c.film_id] = row
        elif c.operation == "update" and exists:
            films[c.film_id] = row
        elif c.operation == "delete" and exists and not held:
            del films[c.film_id]
        elif c.operation == "rekey" and exists and c.new_film_id is not None and c.new_film_id not in films:
            films[c.new_film_id] = films.pop(c.film_id)
            copies = [c.new_film_id if f == c.film_id else f for f in copies]
            cast = [(a, c.new_film_id if f == c.film_id else f) for a, f in cast]
        else:
            refused.add(c.change_id)
    return films, copies, cast, refused


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def replayed(spark, request):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    tables = [read_table(spark, data_dir, t) for t in ("film", "inventory", "film_actor", "change_log")]
    tables[3] = tables[3].where("subject = 'film'")
    return data_dir, tables[1].collect(), plain_replay(*(t.collect() for t in tables))


def test_replay_equals_changes_one_by_one(spark, replayed, tmp_path):
    data_dir, _, (films, copies, cast, refused) = replayed
    out = str(tmp_path / "out")
    got = {tuple(r) for r in jobs.film_change_replay_job(spark, data_dir, out).collect()}
    assert got == {(f, title, name, copies.count(f), len({a for a, g in cast if g == f})) for f, (title, _, name) in films.items()}
    assert {r.change_id for r in spark.read.parquet(os.path.join(out, "refused_changes")).collect()} == refused


def test_refreshed_totals_equal_a_full_recount(spark, replayed):
    data_dir, inventory, (films, copies, _, _) = replayed
    category = {c.inventory_id: films[f][2] for c, f in zip(inventory, copies) if f in films and films[f][1] is not None}
    of_rental = {r.rental_id: category.get(r.inventory_id) for r in read_table(spark, data_dir, "rental").collect()}
    expected = {}
    for p in read_table(spark, data_dir, "payment").collect():
        if of_rental.get(p.rental_id) is not None:
            expected[of_rental[p.rental_id]] = expected.get(of_rental[p.rental_id], 0) + p.amount
    rows = jobs.category_sales_refresh_job(spark, data_dir).collect()
    assert {r.category: r.sales_after for r in rows if r.sales_after} == expected
    before = {r.category: r.total_sales for r in rental.sales_by_film_category(spark, data_dir).collect()}
    assert {r.category: r.sales_before for r in rows if r.sales_before} == before
