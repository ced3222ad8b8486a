"""Helpers shared by the jobs."""

from __future__ import annotations

import logging

log = logging.getLogger("tessera")
