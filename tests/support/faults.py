"""Fault injection helpers that fail a job at a specific point."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from milepost.storage.warehouse import Transaction, Warehouse

_FAULT_MESSAGE = "killed for the test"


@contextmanager
def killed_before_writing(fatal_table):
    """Inject a fault just before `fatal_table` is written and assert that the block raises."""
    original_replace = Transaction.replace

    def replace_or_fail(tx, table, *args, **kwargs):
        if table == fatal_table:
            raise RuntimeError(_FAULT_MESSAGE)
        return original_replace(tx, table, *args, **kwargs)

    with patch.object(
        Transaction, "replace", replace_or_fail
    ), _expect_injected_fault():
        yield


@contextmanager
def killed_on_publishing(after):
    """Inject a fault just before or after the first commit and assert that the block raises."""
    original_transaction = Warehouse.transaction

    @contextmanager
    def failing_transaction(warehouse, *args):
        with original_transaction(warehouse, *args) as tx:
            yield tx
            if not after:
                raise RuntimeError(_FAULT_MESSAGE)
        raise RuntimeError(_FAULT_MESSAGE)

    with patch.object(
        Warehouse, "transaction", failing_transaction
    ), _expect_injected_fault():
        yield


def _expect_injected_fault():
    return pytest.raises(Exception, match=_FAULT_MESSAGE)
