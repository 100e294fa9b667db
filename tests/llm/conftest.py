import pytest

from voxelmill.llm import frames


@pytest.fixture
def nothing_fits(monkeypatch) -> None:
    """Disable broadcasting of lookup tables and treat any key with three or more rows as a hot key."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(frames, "MAX_ROWS_PER_KEY", 2)


@pytest.fixture(params=["small", "large"])
def either_plan(request) -> None:
    if request.param == "large":
        request.getfixturevalue("nothing_fits")
