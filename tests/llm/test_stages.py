"""Test checkpointing and resuming sequential pipeline stages."""

import pytest

from lessontrail.llm.stages import list_completed_stages, run_stages
from tests.llm.support import create_documents_df, generate_text, collect_sorted_tuples


def write_documents(spark, folder):
    documents_df = create_documents_df(
        spark, [(doc_id, generate_text(doc_id)) for doc_id in range(6)]
    )
    documents_df.withColumnRenamed("lang", "odd, name").write.parquet(
        f"{folder}/documents.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    return write_documents(spark, tmp_path_factory.mktemp("corpus"))


def keep(condition):
    return lambda spark, docs, folder: docs.filter(condition)


def never_again(spark, docs, folder):
    pytest.fail("a finished stage was run again")


def test_interrupted_run_resumes_after_last_completed_stage(spark, corpus, tmp_path):
    output_path = str(tmp_path)
    fail_during_write = keep("IF(doc_id = 4, raise_error('disk lost'), true)")
    stages = [("even", keep("doc_id % 2 = 0")), ("large", fail_during_write)]
    with pytest.raises(Exception, match="disk lost"):
        run_stages(spark, stages, corpus, output_path)
    assert [
        checkpoint.name for checkpoint in list_completed_stages(spark, output_path)
    ] == ["even"]

    stages = [("even", never_again), ("large", keep("doc_id > 0"))]
    result_df = run_stages(spark, stages, corpus, output_path)
    assert collect_sorted_tuples(result_df, "doc_id", "odd, name") == [
        (2, "en"),
        (4, "en"),
    ]
    assert [
        checkpoint.rows for checkpoint in list_completed_stages(spark, output_path)
    ] == [3, 2]


def test_rejects_output_folder_from_different_run(spark, corpus, tmp_path):
    output_path = str(tmp_path / "output")
    assert run_stages(spark, [("none", keep("false"))], corpus, output_path).isEmpty()
    with pytest.raises(ValueError, match="holds none"):
        run_stages(spark, [("other", never_again)], corpus, output_path)
    other_corpus = write_documents(spark, tmp_path / "other")
    with pytest.raises(ValueError, match="holds none"):
        run_stages(spark, [("none", never_again)], other_corpus, output_path)
