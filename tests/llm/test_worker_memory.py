"""Workers cache compiled models only while tasks use them, and Arrow batch sizes are capped."""

from farewind.llm.support.tasks import map_batches
from farewind.llm.support.worker_memory import kept_while_used, task_memory
from tests.support import settings

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_model_is_rebuilt_only_for_new_arguments_or_after_eviction():
    build_calls = []
    compile_model = kept_while_used(lambda name: build_calls.append(name))
    for names in (["a", "a"], ["a"], ["b"], [], ["b"]):
        with task_memory():
            for name in names:
                compile_model(name)
    assert build_calls == ["a", "b", "b"]


def test_arrow_batch_size_is_capped_unless_already_configured(spark):
    df = spark.createDataFrame([("a",)], "text string")
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    map_batches(df, lambda batches: iter(()), "text string")
    assert int(spark.conf.get(ARROW_BATCH_BYTES_KEY)) == 4 << 20
    with settings(spark, {ARROW_BATCH_BYTES_KEY: "1000"}):
        map_batches(df, lambda batches: iter(()), "text string")
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "1000"
