"""Fault injection at commit boundaries."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from trunkline.folders import Folder

CRASH_MESSAGE = "crash made up for the test"


@contextmanager
def crash_at_commit(
    number: int = 1, after: bool = False, under: str = ""
) -> Iterator[None]:
    """Inject a failure just before or after the n-th commit and assert that the block raises it.

    Only commits whose path contains ``under`` are counted.
    """
    original_publish = Folder.publish_text
    commit_counter = count(1)

    def publish_or_crash(folder: Folder, name: str, text: str) -> None:
        should_crash = (
            under in folder.path
            and folder.path.endswith("/commits")
            and next(commit_counter) == number
        )
        if after or not should_crash:
            original_publish(folder, name, text)
        if should_crash:
            raise RuntimeError(CRASH_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=CRASH_MESSAGE
    ):
        patch.setattr(Folder, "publish_text", publish_or_crash)
        yield
