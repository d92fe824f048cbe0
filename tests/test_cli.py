"""The command line trains, validates and scores delimited files."""

from __future__ import annotations

import json
import os

import numpy as np

from gradewise.__main__ import main


def _csv(path, n, seed, with_label=True, reverse=False):
    # Made-up measurements for the test, with quoted headers and some NA fields.
    rng = np.random.default_rng(seed)
    names = ['"fixed acidity"', " 'alcohol' ", '"""pH"""']
    cols = list(range(3))
    if reverse:
        cols.reverse()
    header = [names[i] for i in cols] + (['"quality"'] if with_label else [])
    lines = [";".join(header)]
    for i in range(n):
        x = rng.normal(size=3)
        grade = 5 + int(x[0] + x[1] > 0) + int(x[0] + x[1] > 1.2)
        fields = [f"{x[j]:.4f}" for j in cols] + ([str(grade)] if with_label else [])
        if i % 37 == 0:
            fields[0] = "NA"
        lines.append(";".join(fields))
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_train_validate_score_round_trip(spark, scratch, capsys):
    train = _csv(os.path.join(scratch, "train.csv"), 400, 1)
    validation = _csv(os.path.join(scratch, "validation.csv"), 200, 2)
    unlabelled = _csv(os.path.join(scratch, "score.csv"), 50, 3, with_label=False, reverse=True)
    model = os.path.join(scratch, "model")
    assert main(["train", "--data", train, "--model", model]) == 0
    trained = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert trained["accuracy"] > 0.6
    assert main(["validate", "--data", validation, "--model", model]) == 0
    validated = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert validated["n"] == 200 and validated["f1"] > 0.5
    out = os.path.join(scratch, "scored")
    assert main(["score", "--data", unlabelled, "--model", model, "--output", out]) == 0
    scored = spark.read.parquet(out)
    assert scored.count() == 50 and "prediction" in scored.columns
