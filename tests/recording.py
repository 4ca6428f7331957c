"""A transport that records each request to a file so tests can inspect what executors sent."""

import json
import time
import uuid
from pathlib import Path

from nightshelf.transports.stand_in import stand_in_pim


class RecordingTransport:
    def __init__(self, folder: Path, pim=stand_in_pim) -> None:
        folder.mkdir()
        self._folder = folder

        def transport(phase, payloads):
            request = {"phase": phase, "payloads": list(map(json.loads, payloads))}
            request["opened"] = time.time()
            try:
                return pim(phase, payloads)
            finally:
                request["closed"] = time.time()
                (folder / uuid.uuid4().hex).write_text(json.dumps(request))

        self.transport = transport

    def requests(self, phase: str | None = None) -> list[dict]:
        recorded = (json.loads(path.read_text()) for path in self._folder.iterdir())
        return [request for request in recorded if phase in (None, request["phase"])]

    def sent(self, phase: str) -> list[str]:
        return sorted(
            p["identifier"] for r in self.requests(phase) for p in r["payloads"]
        )
