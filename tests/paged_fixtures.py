"""Fetchers for exercising the paged source offline.

The records they serve are made up for the tests; failures are injected by
counting requests per page in a small file beside the records.
"""

import json
import os


class FlakyFetcher:
    """Serves ``path`` (JSON lines); page numbers listed in ``fail_pages`` fail ``fail_times`` times each."""

    def __init__(self, options):
        self.path = options["path"]
        self.limit = int(options.get("page_size", 3))
        self.fail_pages = {int(p) for p in options.get("fail_pages", "").split(",") if p}
        self.fail_times = int(options.get("fail_times", 0))

    def _records(self):
        with open(self.path, encoding="utf-8") as fh:
            return [json.loads(line) for line in fh if line.strip()]

    def count(self, where):
        return len(self._records())

    def page(self, offset, limit, where):
        page_no = offset // limit
        if page_no in self.fail_pages:
            marker = f"{self.path}.tries-{page_no}"
            tries = int(open(marker).read()) if os.path.exists(marker) else 0
            with open(marker, "w") as fh:
                fh.write(str(tries + 1))
            if tries < self.fail_times:
                raise ConnectionError(f"injected failure of page {page_no}")
        return self._records()[offset : offset + limit]
