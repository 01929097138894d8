"""Model test doubles for recording requests, stubbing responses and injecting failures."""

import json
import sys
import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark import cloudpickle

from moodline.models.hosted import Response
from moodline.models.interface import (
    SCORING_SETTINGS,
    Client,
    Model,
    FatalModelError,
    Request,
)
from moodline.models.standin import StandInScorer

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RecordingModel(Model):
    """Wraps a model and logs its requests to one file per connection."""

    def __init__(self, folder: Path, model: Model | None = None):
        self.folder = folder
        self.model = model or StandInScorer()

    def connect(self) -> Client:
        client = self.model.connect()
        log_path = self.folder / f"{uuid.uuid4()}.calls"
        log_path.touch()

        def handle_request(request: Request):
            with log_path.open("a") as log_file:
                print(
                    json.dumps(
                        {**request._asdict(), "settings": request.settings._asdict()}
                    ),
                    file=log_file,
                )
            return client(request)

        return handle_request

    def connections(self) -> int:
        return len(list(self.folder.glob("*.calls")))

    def requests(self) -> list[dict]:
        log_paths = self.folder.glob("*.calls")
        return [
            json.loads(line)
            for log_path in log_paths
            for line in log_path.read_text().splitlines()
        ]

    def texts(self) -> list[str]:
        """Return the sorted post texts extracted from the recorded scoring prompts."""
        prompts = (request["prompt"] for request in self.requests())
        return sorted(
            prompt.partition("Post: ")[2].removesuffix("\n\nScore:")
            for prompt in prompts
        )


class StubModel(Model):
    """A model whose client is the given function."""

    def __init__(self, client: Client, tasks: int | None = None, threads: int = 1):
        self.client = client
        self.tasks = tasks
        self.threads = threads

    def connect(self) -> Client:
        return self.client


class FatalErrorModel(Model):
    """Delegates to the given model, but fails the job with `FatalModelError` on requests matching `is_fatal`."""

    def __init__(self, is_fatal: Callable[[Request], bool], model: Model | None = None):
        self.is_fatal = is_fatal
        self.model = model or StandInScorer()

    def connect(self) -> Client:
        client = self.model.connect()

        def handle_request(request: Request):
            if self.is_fatal(request):
                raise FatalModelError("key revoked")
            return client(request)

        return handle_request


def stand_in_service(url: str, body: bytes, headers: dict, timeout: float) -> Response:
    """Fake the `HostedModel` transport using `StandInScorer`, without opening a network connection."""
    try:
        choices = StandInScorer().connect()(
            Request(json.loads(body)["prompt"], SCORING_SETTINGS)
        )
    except RuntimeError:
        return Response(503, b"", retry_after=0.0)
    return Response(
        200, json.dumps({"choices": [{"text": choice} for choice in choices]}).encode()
    )
