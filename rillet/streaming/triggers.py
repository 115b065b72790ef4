"""Run modes for streaming jobs."""

from __future__ import annotations

MODES = ("continuous", "drain", "back_to_back")


def trigger_for(mode: str, interval: str = "20 seconds") -> dict:
    """Keyword arguments for ``DataStreamWriter.trigger``.

    'continuous' runs a micro-batch every ``interval``; 'drain' processes the
    backlog and stops (on the same checkpoint, so both modes can alternate);
    'back_to_back' starts each micro-batch as soon as the last one ends.
    Anything else is rejected.
    """
    if mode == "continuous":
        return {"processingTime": interval}
    if mode == "drain":
        return {"availableNow": True}
    if mode == "back_to_back":
        return {}
    raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
