"""Synthetic statistics rows whose size is dominated by an incompressible description."""

import random

from tests.support import make_statistics_row

TEXT_BYTES = 4000


def make_long_rows(count, **overrides):
    rng = random.Random(3)
    descriptions = (rng.randbytes(TEXT_BYTES // 2).hex() for _ in range(count))
    return [
        make_statistics_row(video_id=f"v{n}", description=text) | overrides
        for n, text in enumerate(descriptions)
    ]
