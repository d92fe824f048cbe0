import corpus_pipeline
from gradewise.llm import queries
from gradewise.llm.ngram_join import similar_documents


def test_stages_take_effect(spark, tables_small):
    docs = spark.read.parquet(f"{tables_small}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables_small).cache()
        seen[name] = docs
        if name != "packing":
            assert docs.columns == columns
    graded, lines, single, mixed, packed = seen.values()
    toxic = spark.read.parquet(f"{tables_small}/labels.parquet").where("toxic = 1")
    assert graded.join(toxic, "doc_id").count() < 0.3 * toxic.count()
    groups = similar_documents(lines).groupBy("component_id").count().count()
    assert single.count() == groups
    assert mixed.select("doc_id").distinct().count() == single.count() < mixed.count()
    assert packed.select("doc_id").distinct().count() == single.count()


def test_documents_of_common_lines_only_are_dropped(spark):
    """Made-up documents on twelve sites, every second one without text of its own."""
    rows = [(i, "Read more\n\nSign in" + f"\nown text {i}" * (i % 2), f"s{i}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text.split() for r in corpus_pipeline.drop_common_lines(spark, docs, "").collect()}
    assert got == {0: ["Read", "more", "Sign", "in"]} | {i: ["own", "text", str(i)] for i in range(1, 12, 2)}


def test_repeated_rows_and_copies_without_id_are_kept_once(spark):
    """Made-up documents, some repeated with the same id and some without any."""
    one, two, three = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, one), (1, one), (2, two), (None, two), (None, three), (None, three), (None, three + " more"), (3, ""), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert len(got) == 4 and {(1, one), (2, two), (3, "")} <= set(got)
    assert [i for i, text in got if text.startswith("c0 ")] == [None]


def test_page_addresses(spark, tables_medium):
    """Hosts that name what is unwanted are blocked, others are not."""
    got = queries.url_verdicts(spark, tables_medium).where("rule is null").collect()
    unwanted = ("casino", "pills", "bets", "adult", "spam", "ads-")
    wrong = [r.host for r in got if (r.verdict == "block") != any(x in r.host for x in unwanted)]
    assert len(got) > 50 and len(wrong) <= 0.05 * len(got), wrong
