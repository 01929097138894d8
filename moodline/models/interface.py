"""Language model interface and per-task batch inference."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple


class SamplingSettings(NamedTuple):
    """Sampling parameters for a model call. `chat` selects a chat completion instead of a text completion."""

    max_tokens: int
    temperature: float
    top_p: float = 1.0
    frequency_penalty: float = 0.0
    presence_penalty: float = 0.0
    stop: str | None = None
    chat: bool = False

    def sampling(self) -> dict[str, int | float | str]:
        """Return the parameters to include in the request payload."""
        return {
            key: value
            for key, value in self._asdict().items()
            if key != "chat" and value is not None
        }


# Sampling settings for generating and scoring posts.
GENERATION_SETTINGS = SamplingSettings(max_tokens=50, temperature=0.7, chat=True)
SCORING_SETTINGS = SamplingSettings(max_tokens=20, temperature=0.2, stop="\n")


class PromptTemplate(NamedTuple):
    """The text placed before and after a post in a scoring prompt."""

    before: str
    after: str


SCORE_TEMPLATE = PromptTemplate(
    before=(
        "Rate the mood of this post with one number from -10.0 (very negative) through 0 (neutral)"
        " to 10.0 (very positive).\n\nPost: "
    ),
    after="\n\nScore:",
)


class Request(NamedTuple):
    """A single model request. `attempt` is the job's 1-based attempt number for this prompt."""

    prompt: str
    settings: SamplingSettings
    system: str | None = None
    attempt: int = 1


# Takes a request and returns the model's choices, or raises if the call failed.
Client = Callable[[Request], Sequence[str | None]]

# (first choice or None, error or None, call end time in epoch microseconds)
Reply = tuple[str | None, str | None, int]


class FatalModelError(Exception):
    """Raised when no call can succeed, e.g. with a revoked API key. Fails the job; other errors fail one row."""


class Model(ABC):
    """A picklable model configuration. Each task connects once and reuses the client for all its rows."""

    # Maximum number of tasks calling the model concurrently. None keeps the input partitioning.
    tasks: int | None = None
    # Number of concurrent calls per task. If greater than 1, the client must be thread-safe.
    threads: int = 1

    @abstractmethod
    def connect(self) -> Client:
        """Open a client. Runs on the executor, so sockets and secrets are never pickled."""


def run_inference_batches(
    model: Model, batches: Iterable[list[Request]]
) -> Iterator[list[Reply]]:
    """Yield each batch's replies, one per request and in request order, using a single client."""
    send_request = partial(_call_model, model.connect())
    with ThreadPoolExecutor(model.threads) as pool:
        map_fn = pool.map if model.threads > 1 else map
        for requests in batches:
            yield list(map_fn(send_request, requests))


def _call_model(client: Client, request: Request) -> Reply:
    completion, error = None, "no prompt"
    if request.prompt is not None:
        try:
            completion, error = _get_first_choice(client(request)), None
        except FatalModelError:
            raise
        except Exception as exc:
            error = ascii(exc)
    return completion, error, time.time_ns() // 1000


def _get_first_choice(choices: Sequence[str | None]) -> str:
    if isinstance(choices, str):
        raise FatalModelError("A client must return a list of choices, not one string.")
    if not choices or choices[0] is None:
        raise ValueError("no choice in the reply")
    # The token limit can split an emoji's surrogate pair, and Arrow rejects lone surrogates.
    return choices[0].encode("utf-8", "replace").decode("utf-8")
