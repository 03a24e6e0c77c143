"""Enforce model graph conventions as new tables are added."""

import pytest

from slotflow.jobs import JOBS
from slotflow.operators.frames import parse_schema
from slotflow.plans.graph import MODELS, STAGING, upstream
from slotflow.plans.schemas import TABLE_CONTRACTS
from slotflow.quality.suite import DATA_TESTS
from slotflow.sources.schemas import SOURCES
from slotflow.specs import has_specification
from slotflow.warehouse.loads import INCREMENTAL_LOADERS


def test_model_inputs_and_tested_relations_exist():
    referenced = {name for model in MODELS.values() for name in model.inputs} | {
        test.table for test in DATA_TESTS
    }
    assert referenced <= MODELS.keys() | SOURCES.keys()


def test_each_source_is_staged_exactly_once():
    staged_sources = [
        source for name in STAGING for source in upstream(name) & SOURCES.keys()
    ]
    assert sorted(staged_sources) == sorted(SOURCES.keys() - {"export_files"})
    assert len(staged_sources) == len(STAGING)


@pytest.mark.parametrize("name", TABLE_CONTRACTS)
def test_published_table_follows_conventions(spark, name):
    contract = TABLE_CONTRACTS[name]
    assert name.startswith(("dim_", "fct_", "bridge_"))
    assert set(contract.key) <= set(parse_schema(contract.columns).names)
    assert has_specification(name)
    assert SOURCES.keys().isdisjoint(MODELS[name].inputs)
    assert contract.partition_by or name not in INCREMENTAL_LOADERS


def test_every_job_has_a_docstring():
    assert [name for name, job in JOBS.items() if not job.__doc__] == []
