"""The `tagtide` command-line interface."""

from __future__ import annotations

from collections.abc import Sequence
from tagtide.cli.invocation import Invocation
from tagtide.cli.queries import list_queries
from tagtide.session import build_session
