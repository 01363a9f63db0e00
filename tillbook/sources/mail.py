"""Report messages and two built-in mailers. A mailer is any picklable callable that raises on failure."""

from __future__ import annotations

import posixpath
import smtplib
import ssl
from collections.abc import Callable
from dataclasses import dataclass, field
from email.message import EmailMessage

from tillbook.files import read_bytes, write_bytes

_WORKBOOK_MIME_TYPE = {
    "maintype": "application",
    "subtype": "vnd.openxmlformats-officedocument.spreadsheetml.sheet",
}


@dataclass(frozen=True)
class Message:
    """An outgoing message with the URIs of its workbook attachments. `message_id` is stable across retries."""

    message_id: str
    sender: str
    recipient: str
    subject: str
    body: str
    attachments: tuple[str, ...]


Mailer = Callable[[Message], None]


def compose_email(message: Message) -> EmailMessage:
    """Build an email from a message and attach its workbooks."""
    email = EmailMessage()
    headers = {
        "From": message.sender,
        "To": message.recipient,
        "Subject": message.subject,
    }
    for name, value in {
        **headers,
        "Message-ID": f"<{message.message_id}@tillbook>",
    }.items():
        email[name] = value
    email.set_content(message.body, cte="quoted-printable")
    for uri in message.attachments:
        email.add_attachment(
            read_bytes(uri), filename=posixpath.basename(uri), **_WORKBOOK_MIME_TYPE
        )
    return email


@dataclass(frozen=True)
class SmtpMailer:
    """Submits each message to an SMTP relay over a verified STARTTLS connection."""

    host: str
    port: int = 587
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    timeout_seconds: float = 60

    def __call__(self, message: Message) -> None:
        with smtplib.SMTP(self.host, self.port, timeout=self.timeout_seconds) as smtp:
            smtp.starttls(context=ssl.create_default_context())
            if self.password:
                smtp.login(self.user or message.sender, self.password)
            smtp.send_message(compose_email(message))


@dataclass(frozen=True)
class PickupFolderMailer:
    """Writes each message as an `.eml` file under a folder URI, for a mail service to pick up."""

    folder: str

    def __call__(self, message: Message) -> None:
        write_bytes(
            f"{self.folder}/{message.message_id}.eml", bytes(compose_email(message))
        )
