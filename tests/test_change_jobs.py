"""Comparisons of batches by meaning, against a count row by row over whole tables."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from ontograde.operators.columns import profiled_names, value_cells
from ontograde.plans import change_jobs, jobs

CODED = change_jobs.CODED_COLUMNS


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def classes(spark, tables):
    """The concept of every distinct text of the feeds."""
    return {r.term: r.class_uri for r in jobs.best_annotation(spark, tables).collect()}


def test_concept_mix_shift(spark, tables, classes):
    cells = defaultdict(lambda: defaultdict(Counter))
    for name in jobs.FEEDS:
        feed = jobs.Tables(spark, tables).feed(name)
        assert profiled_names(feed.schema)
        for ts, column, value in value_cells(feed).collect():
            if value:
                cells[name, column][ts][classes.get(value)] += 1
    want = {}
    for (name, column), batches in cells.items():
        earlier = Counter()
        for ts in sorted(batches, key=int):
            now = batches[ts]
            if earlier:
                rises = {c: Fraction(now[c], now.total()) - Fraction(earlier[c], earlier.total()) for c in now | earlier}
                risen = [(-rise, c) for c, rise in rises.items() if c and rise > 0]
                want[name, ts, column] = (float(sum(map(abs, rises.values())) / 2), min(risen)[1] if risen else None)
            earlier += now
    got = {tuple(r[:3]): tuple(r[3:]) for r in change_jobs.concept_mix_shift(spark, tables).collect()}
    assert got.keys() == want.keys() and len(want) > 100
    assert all(got[k][1] == want[k][1] and got[k][0] == pytest.approx(want[k][0], abs=1e-12) for k in want)


def test_record_corrections(spark, tables, classes):
    held = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for row in jobs.Tables(spark, tables).feed().select("record_id", "processing_dttm", *CODED).collect():
        for name in CODED:
            held[row.record_id][row.processing_dttm][name] |= {row[name]} - {None, ""}
    want = set()
    for record, batches in held.items():
        order = sorted(batches, key=int)
        for old, new in zip(order, order[1:], strict=False):
            for name in CODED:
                if batches[old][name] != batches[new][name]:
                    before, after = (tuple(sorted({classes[t] for t in batches[ts][name] if t in classes})) for ts in (old, new))
                    change = ("unmatched" if not before and not after else "wording" if before == after
                              else "gained" if not before else "lost" if not after else "meaning")
                    want.add((record, new, name, old, before, after, change))
    got = [(*r[:4], tuple(r.previous_classes), tuple(r.classes), r.change)
           for r in change_jobs.record_corrections(spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want and want


def test_note_code_suggestions(spark, tables):
    mentions = defaultdict(set)
    labels = {r.class_uri: r.pref_label for r in jobs.Tables(spark, tables).table("concept_terms").collect()}
    for r in jobs.annotate_terms(spark, tables).collect():
        mentions[r.term].add((r.class_uri, r.ontology_uri))
    best = {r.term: r.ontology_uri for r in jobs.best_annotation(spark, tables).collect()}
    rows = jobs.Tables(spark, tables).feed().collect()
    totals, noted, named, filled = defaultdict(Counter), defaultdict(set), defaultdict(set), set()
    for row in rows:
        key = (row.record_id, row.processing_dttm)
        noted[key] |= mentions[row.clinician_note]
        for name in CODED:
            if row[name]:
                filled.add((*key, name))
                named[*key, name] |= {c for c, _ in mentions[row[name]]}
                if row[name] in best:
                    totals[row.processing_dttm, name][best[row[name]]] += 1
    dominant = {k: min(c, key=lambda uri: (-c[uri], uri)) for k, c in totals.items()}
    want = {(*key, name, c, labels[c], (*key, name) not in filled)
            for key, found in noted.items() for c, uri in found for name in CODED
            if dominant.get((key[1], name)) == uri and c not in named[*key, name]}
    got = change_jobs.note_code_suggestions(spark, tables).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want and want
