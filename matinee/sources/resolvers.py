"""A resolver that fetches movie descriptions from an HTTP service."""

from contextlib import closing
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPConnection, HTTPSConnection
from urllib.parse import urlsplit, urlunsplit


@dataclass(frozen=True)
class HttpResolver:
    """Fetches ``url`` with ``{id}`` replaced by the external id.

    The URL often contains an API key, so it is omitted from the repr and from error messages.
    """

    url: str = field(repr=False)
    method: str = "GET"

    def __call__(
        self, external_id: int, connect_timeout: float, read_timeout: float
    ) -> str:
        parsed_url = urlsplit(self.url.replace("{id}", str(external_id)))
        connection_cls = {"http": HTTPConnection, "https": HTTPSConnection}[
            parsed_url.scheme
        ]
        with closing(
            connection_cls(parsed_url.netloc, timeout=connect_timeout)
        ) as connection:
            connection.connect()
            connection.sock.settimeout(read_timeout)
            connection.request(
                self.method,
                urlunsplit(("", "", parsed_url.path or "/", parsed_url.query, "")),
            )
            response = connection.getresponse()
            if response.status != HTTPStatus.OK:
                raise OSError(
                    f"the service answered {response.status} for id {external_id}"
                )
            return response.read().decode(response.headers.get_content_charset("utf-8"))
