"""Client for an HTTP completions API, with rate limiting, timeouts and retries."""

import email.utils
import http.client
import json
import os
import random
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from moodline.models.interface import Client, Model, FatalModelError, Request

# Transient statuses are retried. Fatal statuses mean that every other request would fail too.
TRANSIENT_STATUSES = frozenset({408, 429, 500, 502, 503, 504})
FATAL_STATUSES = frozenset({401, 403, 404})


class Response(NamedTuple):
    status: int
    body: bytes
    retry_after: float | None = None


# Takes the URL, body, headers and timeout of a POST.
Transport = Callable[[str, bytes, Mapping[str, str], float], Response]


def post(url: str, body: bytes, headers: Mapping[str, str], timeout: float) -> Response:
    """Send one POST request. The headers contain the API key, so they are not forwarded on redirects."""
    request = urllib.request.Request(url, data=body, method="POST")
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return Response(response.status, response.read())
    except urllib.error.HTTPError as exc:
        return Response(
            exc.code, exc.read(), _parse_retry_after(exc.headers.get("Retry-After", ""))
        )


def _parse_retry_after(retry_after: str) -> float | None:
    """Parse a Retry-After header (seconds or an HTTP date) into a delay in seconds, or None if invalid."""
    if retry_after.isdecimal():
        return float(retry_after)
    date = email.utils.parsedate_tz(retry_after)
    return max(0.0, email.utils.mktime_tz(date) - time.time()) if date else None


@dataclass(frozen=True)
class HostedModel(Model):
    """The model `name` at a service with `/completions` and `/chat/completions` under `url`.

    Each of the `tasks` tasks keeps to an equal share of `requests_per_second`, retries included, so the
    job as a whole stays within the limit without any coordination. `key_variable` names the environment
    variable that holds the key on the executors; the key itself never enters a plan or a log. If the
    service asks for a wait, all threads of the task keep it in full.
    """

    url: str
    name: str
    requests_per_second: float
    key_variable: str | None = None
    tasks: int = 8
    threads: int = 8
    timeout_seconds: float = 30.0
    max_tries: int = 4
    backoff_seconds: float = 1.0
    transport: Transport = post

    def connect(self) -> Client:
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            if self.key_variable not in os.environ:
                raise FatalModelError(
                    f"{self.key_variable} is not set on the executor."
                )
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"
        rate_limiter = Pacer(self.requests_per_second / self.tasks)
        return lambda request: self._call(request, headers, rate_limiter)

    def _call(
        self, request: Request, headers: Mapping[str, str], rate_limiter: "Pacer"
    ) -> list[str | None]:
        payload = {"model": self.name, **request.settings.sampling()}
        if request.settings.chat:
            content_by_role = {"system": request.system, "user": request.prompt}
            messages = [
                {"role": role, "content": text}
                for role, text in content_by_role.items()
                if text is not None
            ]
            choices = self._send(
                "chat/completions",
                {**payload, "messages": messages},
                headers,
                rate_limiter,
            )
            return [choice["message"]["content"] for choice in choices]
        choices = self._send(
            "completions", {**payload, "prompt": request.prompt}, headers, rate_limiter
        )
        return [choice["text"] for choice in choices]

    def _send(
        self,
        route: str,
        payload: dict,
        headers: Mapping[str, str],
        rate_limiter: "Pacer",
    ) -> list[dict]:
        url = f"{self.url.rstrip('/')}/{route}"
        body = json.dumps(payload).encode()
        for attempt in range(1, self.max_tries + 1):
            rate_limiter.wait_turn()
            try:
                response = self.transport(url, body, headers, self.timeout_seconds)
            except (OSError, http.client.HTTPException) as exc:
                error, retry_after = repr(exc), None
            else:
                if response.status == 200:
                    return json.loads(response.body)["choices"]
                error, retry_after = f"HTTP {response.status}", response.retry_after
                if response.status in FATAL_STATUSES:
                    raise FatalModelError(f"{error} from {url}")
                if response.status not in TRANSIENT_STATUSES:
                    break
            if retry_after is not None:
                rate_limiter.pause(retry_after)
            elif attempt < self.max_tries:
                time.sleep(
                    random.uniform(0.5, 1.0) * self.backoff_seconds * 2 ** (attempt - 1)
                )
        raise ConnectionError(f"{error} on try {attempt}")


class Pacer:
    """Thread-safe rate limiter that spaces calls evenly and blocks all threads while paused."""

    def __init__(self, requests_per_second: float):
        self._spacing = 1 / requests_per_second
        self._next_turn = time.monotonic()
        self._pauses = 0
        self._state = threading.Condition()

    def wait_turn(self) -> None:
        while True:
            with self._state:
                self._state.wait_for(lambda: not self._pauses)
                now = time.monotonic()
                scheduled_at = max(self._next_turn, now)
                self._next_turn = scheduled_at + self._spacing
            if scheduled_at > now:
                time.sleep(scheduled_at - now)
            if not self._pauses:
                return

    def pause(self, seconds: float) -> None:
        with self._state:
            self._pauses += 1
        try:
            time.sleep(seconds)
        finally:
            with self._state:
                self._pauses -= 1
                self._state.notify_all()
