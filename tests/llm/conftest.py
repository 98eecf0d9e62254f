"""Edge-case and empty corpus fixtures that every operator must handle."""

import pytest

from tests.llm.corpora import make_edge_case_documents


@pytest.fixture(params=["odd", "empty"])
def any_documents(request):
    return make_edge_case_documents() if request.param == "odd" else []
