"""Which model is in service, and how another one takes over."""

from __future__ import annotations

import pytest

from gradewise.operators.model import fill_values, fit_classifier
from gradewise.plans import wine
from gradewise.plans.service import ModelService, promoted_model


def test_promotion_keeps_the_better_model(spark, tables_small, scratch):
    rows = {r.model: r for r in promoted_model(spark, tables_small, f"{scratch}/service").collect()}
    old, new = rows["incumbent"], rows["candidate"]
    assert old.n == new.n > 0 and new.train_rows == wine.samples(spark, tables_small).where("quality is not null").count() > old.train_rows
    assert new.in_service == (new.f1 > old.f1) != old.in_service
    service = ModelService(spark, f"{scratch}/service")
    assert service._last().entry == 1 + new.in_service
    kept = [r for r in rows.values() if r.in_service][0]
    assert service._last().train_rows == kept.train_rows


def test_worse_and_equal_candidates_stay_out(spark, scratch):
    """Made-up samples whose grade follows from one measurement; the candidate learns from shuffled grades."""
    good = spark.createDataFrame([(float(i % 3), float(i), 3 + i % 3) for i in range(90)], "a double, b double, quality int")
    bad = good.selectExpr("a", "b", "3 + cast(b / 30 as int) as quality")
    service = ModelService(spark, f"{scratch}/service", {"access_key": "test-key"})
    with pytest.raises(FileNotFoundError):
        service.load()
    first = service.promote(good, good, features=["a", "b"]).collect()
    assert [(r.model, r.f1, r.in_service) for r in first] == [("candidate", 1.0, True)]
    for train in (bad, good):
        got = {r.model: r for r in service.promote(train, good, features=["a", "b"]).collect()}
        assert got["incumbent"].in_service and not got["candidate"].in_service and service._last().entry == 1
    assert fill_values(service.load()) == pytest.approx([1.0, 44.5])
    with pytest.raises(Exception, match="(?i)exist"):  # compared with an entry that another model has followed since
        service.put(fit_classifier(bad, features=["a", "b"]), 90, after=0)
    assert service._last().entry == 1
