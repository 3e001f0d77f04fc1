import pytest

from medallion.llm.source_mixing import cycled_weights, mix_sources, plan_mixture

from .rows import WORD, documents, odd_rows, sentence


def water_level(sizes, weights, share, most):
    """Targets by handing out the excess again and again."""
    target, left, open_ = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), set(sizes)
    while left > 1e-9 and open_:
        total = sum(weights[s] for s in open_)
        for s in open_:
            target[s] += left * weights[s] / total
        left = sum(max(0, target[s] - most * sizes[s]) for s in open_)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
        open_ = {s for s in open_ if target[s] < most * sizes[s]}
    return target


def test_sources_come_to_their_targets(spark):
    rows = [(k, sentence(k, 20 + k % 90), "en", None if k % 11 == 0 else f"s{k % 13 * (k % 3)}") for k in range(3000)]
    docs = documents(spark, rows)
    weights = {r.source: r.weight for r in cycled_weights(docs).collect()}
    names = sorted((s for s in weights if s is not None)) + [None]
    assert weights == {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    plan = plan_mixture(docs, cycled_weights(docs)).collect()
    assert sorted(map(tuple, plan)) == sorted(map(tuple, plan_mixture(docs.repartition(7), cycled_weights(docs)).collect()))
    sizes, taken, source_of = dict.fromkeys(names, 0), dict.fromkeys(names, 0), {r[0]: r[3] for r in rows}
    for r in plan:
        assert r.size == len(WORD.findall(rows[r.doc_id][1])) and 0 <= r.copies <= 2
        sizes[source_of[r.doc_id]] += r.size
        taken[source_of[r.doc_id]] += r.size * r.copies
    targets = water_level(sizes, weights, 1.5, 2)
    for r in plan:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source], rel=1e-9)
    for source in names:
        assert taken[source] == pytest.approx(targets[source], rel=0.03)
    assert mix_sources(docs, cycled_weights(docs)).count() == sum(r.copies for r in plan)


def test_odd_rows(spark):
    docs = documents(spark, odd_rows())
    assert plan_mixture(docs, cycled_weights(docs)).count() == len(odd_rows())
    assert mix_sources(docs, cycled_weights(docs)).columns == docs.columns
    blank = documents(spark, [(1, None, "en", "a"), (2, "", "en", None)])
    assert {(r.size, r.target, r.copies) for r in plan_mixture(blank, cycled_weights(blank)).collect()} == {(0, 0.0, 0)}
    none = docs.limit(0)
    assert plan_mixture(none, cycled_weights(none)).count() == mix_sources(none, cycled_weights(none)).count() == 0
