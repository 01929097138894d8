"""Test the HTTP model client against scripted responses. The URL, API key and messages are fake."""

import io
import json
import time
import urllib.error
import urllib.request

import pytest

from moodline.models import hosted
from moodline.models.hosted import HostedModel, Response
from moodline.models.interface import (
    SCORING_SETTINGS,
    GENERATION_SETTINGS,
    FatalModelError,
    Request,
    run_inference_batches,
)
from moodline.session import get_configured_model, session_settings

URL = "https://models.invalid/v1"
OK_RESPONSE = Response(200, b'{"choices": [{"text": " 7"}, {"text": "8"}]}')


class FakeTransport:
    """A transport that records requests and returns scripted responses in order, repeating the last one."""

    def __init__(self, *responses):
        self.responses, self.calls = responses, []

    def __call__(self, url, body, headers, timeout):
        response = self.responses[min(len(self.calls), len(self.responses) - 1)]
        self.calls.append(
            {
                "url": url,
                "body": json.loads(body),
                "headers": headers,
                "timeout": timeout,
            }
        )
        if isinstance(response, Exception):
            raise response
        return response


@pytest.fixture
def waits(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr(hosted.time, "sleep", sleep_durations.append)
    return sleep_durations


def ask(transport, request=Request("rate this", SCORING_SETTINGS), **options):
    return HostedModel(
        URL, "m", float("inf"), transport=transport, **options
    ).connect()(request)


def test_completion_request_includes_settings_timeout_and_api_key(monkeypatch):
    monkeypatch.setenv("MODEL_KEY", "not-a-real-key")
    transport = FakeTransport(OK_RESPONSE)
    assert ask(transport, key_variable="MODEL_KEY", timeout_seconds=5) == [" 7", "8"]
    (call,) = transport.calls
    assert (call["url"], call["timeout"]) == (f"{URL}/completions", 5)
    assert call["headers"]["Authorization"] == "Bearer not-a-real-key"
    assert call["body"] == {
        "model": "m",
        "prompt": "rate this",
        **SCORING_SETTINGS.sampling(),
    }


@pytest.mark.parametrize(
    ("system", "roles"), [("be brief", ["system", "user"]), (None, ["user"])]
)
def test_generation_uses_chat_endpoint(system, roles):
    transport = FakeTransport(
        Response(200, b'{"choices": [{"message": {"content": "a post"}}]}')
    )
    assert ask(transport, Request("write", GENERATION_SETTINGS, system)) == ["a post"]
    assert transport.calls[0]["url"] == f"{URL}/chat/completions"
    assert [
        message["role"] for message in transport.calls[0]["body"]["messages"]
    ] == roles


def test_transient_errors_are_retried_with_backoff_or_retry_after(waits):
    transport = FakeTransport(
        TimeoutError(),
        Response(503, b""),
        Response(429, b"", retry_after=17.0),
        OK_RESPONSE,
    )
    assert ask(transport)[0] == " 7"
    assert 0.5 <= waits[0] <= 1 <= waits[1] <= 2 and waits[2:] == [17.0]


@pytest.mark.parametrize(("status", "tries"), [(500, 4), (400, 1)])
def test_exhausted_retries_and_non_retryable_status_raise_connection_error(
    waits, status, tries
):
    transport = FakeTransport(Response(status, b""))
    with pytest.raises(ConnectionError, match=f"HTTP {status}"):
        ask(transport)
    assert len(transport.calls) == tries and len(waits) == tries - 1


def test_rejected_or_missing_api_key_is_fatal():
    with pytest.raises(FatalModelError, match="401"):
        ask(FakeTransport(Response(401, b"")))
    with pytest.raises(FatalModelError, match="not set"):
        ask(FakeTransport(OK_RESPONSE), key_variable="MOODLINE_UNSET_KEY")


def test_threads_share_per_task_rate_limit():
    model = HostedModel(
        URL,
        "m",
        requests_per_second=400,
        tasks=4,
        threads=8,
        transport=FakeTransport(OK_RESPONSE),
    )
    start_time = time.monotonic()
    (replies,) = run_inference_batches(model, [[Request("p", SCORING_SETTINGS)] * 51])
    assert time.monotonic() - start_time >= 0.5
    assert [completion for completion, _, _ in replies] == [" 7"] * 51


def test_long_retry_after_is_not_capped(waits):
    assert (
        ask(FakeTransport(Response(429, b"", retry_after=300.0), OK_RESPONSE))[0]
        == " 7"
    )
    assert waits == [300.0]


def test_rate_limit_response_pauses_all_threads_in_task():
    request_times = []

    def throttle_first_request(*_):
        request_times.append(time.monotonic())
        return (
            Response(429, b"", retry_after=1.5)
            if len(request_times) == 1
            else OK_RESPONSE
        )

    model = HostedModel(
        URL,
        "m",
        requests_per_second=4,
        tasks=1,
        threads=4,
        transport=throttle_first_request,
    )
    (replies,) = run_inference_batches(model, [[Request("p", SCORING_SETTINGS)] * 4])
    assert [completion for completion, _, _ in replies] == [" 7"] * 4
    assert request_times[1] - request_times[0] >= 1.5


def test_post_converts_http_error_to_response(monkeypatch):
    def raise_http_error(request, timeout):
        headers = {"Retry-After": "3"}
        raise urllib.error.HTTPError(
            request.full_url, 429, "slow down", headers, io.BytesIO(b"busy")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert hosted.post(URL, b"{}", {"Content-Type": "application/json"}, 1) == Response(
        429, b"busy", 3.0
    )


def test_model_is_built_from_session_settings(spark):
    settings = {"url": URL, "name": "m", "requestsPerSecond": "50", "tasks": "2"}
    with session_settings(
        spark, {f"spark.moodline.model.{key}": value for key, value in settings.items()}
    ):
        assert get_configured_model(spark) == HostedModel(URL, "m", 50.0, tasks=2)
    assert get_configured_model(spark) is None
