"""Physical plans: parsing and scoring stay narrow and JVM-side; filters reach the scan."""


from conftest import data_dir
from mailsift.operators import models, parse
from mailsift.plans import training
from mailsift.sources.tables import read_table

# Invented training rows.
TRAIN = [("invoice due", "billing"), ("party tonight", "social")]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_is_one_narrow_codegen_projection(spark):
    export = read_table(spark, data_dir("sf0.01"), "mail_export")
    for mode in ("compat", "strict"):
        plan = _plan(parse.parse_messages(export, mode=mode, keep=["file"]))
        assert "Exchange" not in plan
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scoring_has_no_shuffle_or_python(spark):
    model = models.fit_model(spark.createDataFrame(TRAIN, "body string, tag string"))
    export = read_table(spark, data_dir("sf0.01"), "parsed_mail")
    plan = _plan(models.score(model, export, keep=["file"]))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


def test_labelled_rows_push_filters_and_prune_columns(spark):
    parsed = read_table(spark, data_dir("sf0.01"), "parsed_mail")
    split = training.labelled_split(parsed)
    plan = _plan(split)
    assert "PushedFilters: [IsNotNull(body), IsNotNull(tag)]" in plan
    assert "ReadSchema: struct<body:string,file:string,tag:string>" in plan


def test_top_terms_limit_per_group_before_shuffle(spark):
    from mailsift.plans import warehouse

    plan = _plan(warehouse.top_terms_per_folder(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_term_counts_per_row_need_no_shuffle(spark):
    from mailsift.operators import features

    parsed = read_table(spark, data_dir("sf0.01"), "parsed_mail")
    tokens = features.filtered_tokens(features.labelled_rows(parsed).select("file", "body"))
    plan = _plan(features.term_runs(tokens, ["it", "titul"], ["file"]))
    assert "Exchange" not in plan


def test_parallelism_guard_leaves_wide_inputs_alone(spark):
    from mailsift.session import ensure_parallelism

    wide = spark.range(0, 1000, numPartitions=16)
    assert ensure_parallelism(wide, 8) is wide
    assert ensure_parallelism(wide, 1000) is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    assert ensure_parallelism(narrow, 8).rdd.getNumPartitions() == 8


def test_misclassified_rows_are_scored_once(spark):
    from mailsift.operators import evaluate

    model = models.fit_model(spark.createDataFrame(TRAIN, "body string, tag string"))
    parsed = read_table(spark, data_dir("sf0.01"), "parsed_mail")
    scored = models.score(model, parsed, keep=["file", "subject", "tag"])
    plan = _plan(evaluate.misclassified(scored, models.model_labels(model)))
    assert not [line for line in plan.splitlines() if "Filter" in line and "UDF(" in line]
    assert "Exchange" not in plan
