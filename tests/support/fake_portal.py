"""A fake of the portal's HTTP API that handles requests without network access."""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit


@dataclass
class FakePortal:
    """Serve 2023 records with offset pagination. One page is truncated on its first request; another always fails."""

    records: list[dict[str, object]]
    flaky_offset: int
    dead_offset: int
    asked: set[int] = field(default_factory=set)

    def __call__(self, url: str) -> tuple[int | None, str | None]:
        query_params = dict(parse_qsl(urlsplit(url).query))
        assert (
            query_params["$where"]
            == "crash_date between '2023-01-01T00:00:00' and '2023-12-31T23:59:59'"
        )
        if query_params["$select"].startswith("count(*)"):
            return 200, json.dumps([{"total": str(len(self.records))}])

        assert query_params["$order"] == ":id"
        offset = int(query_params["$offset"])
        limit = int(query_params["$limit"])
        is_first_attempt = offset not in self.asked
        self.asked.add(offset)
        body = json.dumps(self.records[offset : offset + limit])
        if offset == self.dead_offset:
            return None, None
        return 200, (
            body[:-9] if offset == self.flaky_offset and is_first_attempt else body
        )
