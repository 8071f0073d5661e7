"""Fixtures for the tokenizer under test and the reference ``tokenizers`` implementation."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from zonemarts.llm.tokenization import DEFAULT_VOCABULARY, load_tokenizer
from zonemarts.sources import scratch


@pytest.fixture(scope="session")
def tokenizer(spark):
    return load_tokenizer(spark)


@pytest.fixture(scope="session")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


@pytest.fixture
def jvm_only(monkeypatch, capsys):
    """Return a check that rejects Python UDFs and Cartesian products in query plans.

    Covers the final result and every materialized intermediate DataFrame.
    """
    intermediate_dfs = []
    original_store = scratch._store

    def store_spy(df, path):
        intermediate_dfs.append(df)
        return original_store(df, path)

    def assert_jvm_only(result_df):
        for df in (*intermediate_dfs, result_df):
            df.explain()
        plans = capsys.readouterr().out
        for node in ("EvalPython", "InPandas", "InArrow", "Cartesian"):
            assert node not in plans
        return result_df

    monkeypatch.setattr(scratch, "_store", store_spy)
    return assert_jvm_only
