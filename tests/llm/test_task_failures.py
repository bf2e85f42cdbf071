"""Tests that results are unaffected when a task fails after emitting partial output, as on executor loss."""

from functools import partial

import pytest
from pyspark import TaskContext

from tarnhouse.llm.mixing import mix_sources
from tarnhouse.llm.packing import pack_chunks
from tarnhouse.llm.queries import MIX_CONFIG, SEQUENCE_TOKENS, build_token_chunks
from tarnhouse.llm.simhash import near_duplicate_groups
from tarnhouse.llm.suffix_dedup import remove_repeated_passages
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents, generate_text

OPERATORS = {
    "groups": near_duplicate_groups,
    "passages": remove_repeated_passages,
    "mix": partial(mix_sources, recipe=MIX_CONFIG),
    "packing": lambda docs: pack_chunks(build_token_chunks(docs), SEQUENCE_TOKENS),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retry_with_reordered_rows_produces_same_result(spark, name):
    def fail_once(batches):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        for batch in batches:
            yield (
                batch if is_first_attempt else batch.sort_by([("doc_id", "descending")])
            )
            if is_first_attempt:
                raise ConnectionError("the executor is gone")

    docs = make_documents(
        spark,
        [
            (doc_id, generate_text(60, doc_id % 30), "ab"[doc_id % 2])
            for doc_id in range(50)
        ],
    )
    flaky_docs = docs.mapInArrow(fail_once, docs.schema)
    assert_same_rows(OPERATORS[name](flaky_docs), OPERATORS[name](docs))
