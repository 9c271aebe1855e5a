"""Jobs that write valid rows and rejects to separate outputs."""

from __future__ import annotations

import pytest

from meteolake.operators.joins import write_checked
from meteolake.plans import collection, topic


@pytest.mark.parametrize("run", [collection.validate_responses, topic.validate_observations])
def test_validation_writes_both_outputs(spark, sf0001, run):
    result = run(spark, sf0001)
    folders = {path.rsplit("/", 2)[1] for path in result.inputFiles()}
    assert folders == {"valid=true", "valid=false"}
    assert result.where("valid <> (size(missing) = 0)").count() == 0


def test_rejects_keep_what_they_lack(spark):
    rows = spark.createDataFrame([(1, True, []), (2, False, ["humidity"])], "id int, valid boolean, missing array<string>")
    assert {(r.id, r.valid, tuple(r.missing)) for r in write_checked(rows, "test").collect()} == {
        (1, True, ()), (2, False, ("humidity",))}
