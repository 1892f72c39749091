"""Tests for rendering health reports as HTML files."""

from html.parser import HTMLParser
from pathlib import Path

from pulsemart.jobs import export
from pulsemart.operators.report_pages import render_pages
from pulsemart.operators.reports import build_health_reports
from pulsemart.plans.dashboard import health_report_pages
from pulsemart.plans.statements import build_statement
from tests.support.compare import run_sql
from tests.support.rows import TODAY, make_table_df


class ParsedPage(HTMLParser):
    """HTML parser that groups a page's text by tag and fails on unclosed or misnested tags."""

    def __init__(self, html: str):
        super().__init__()
        self.open_tags, self.texts = [], {}
        self.feed(html)
        assert self.open_tags == []

    def handle_starttag(self, tag, attrs):
        if tag != "meta":
            self.open_tags.append(tag)

    def handle_endtag(self, tag):
        assert self.open_tags.pop() == tag

    def handle_data(self, data):
        if self.open_tags:
            self.texts.setdefault(self.open_tags[-1], []).append(data)


def test_writes_one_report_file_per_account(spark, awkward_dir, store):
    pages = {
        page.user_id: page
        for page in health_report_pages(
            spark, awkward_dir, out_dir=store.root
        ).collect()
    }
    report_dir = Path(store.snapshot().folder(export.REPORT_FILES))
    reports = run_sql(build_statement("health_report"), awkward_dir).to_pylist()
    assert len(list(report_dir.glob("*/*"))) == len(pages) == len(reports)

    for report in reports:
        page = pages[report["user_id"]]
        assert (report_dir / page.path).read_bytes().decode() == page.html
        texts = ParsedPage(page.html).texts
        assert texts["h1"] == [f"Health report: {report['full_name']}"]
        assert set(report["device_names"]) - {""} <= set(texts.get("td", []))
        assert report["steps"] is None or f"{report['steps']:,}" in texts["dd"]
        has_content = {
            "Today": report["steps"] is not None,
            "Last seven days": report["trend"],
            "Recent activities": report["recent_activity_ids"],
            "Devices": report["device_names"],
        }
        assert all(
            (title in page.empty_sections) != bool(content)
            for title, content in has_content.items()
        )
        assert page.html.count('class="notice"') == len(page.empty_sections)


def test_failed_source_empties_only_its_own_section(spark):
    summary_call = {
        "endpoint": "user_summary",
        "calendar_date": TODAY,
        "payload": '{"totalSteps": 1}',
        "error_text": "",
    }
    sleep_call = {
        "endpoint": "sleep",
        "calendar_date": TODAY,
        "payload": '{"dailySleepDTO": {"sleepTimeSeconds": 27000}}',
    }
    # The name is a synthetic XSS payload.
    accounts_df = make_table_df(
        spark, "accounts", {"full_name": "<script>alert(1)</script>"}
    )
    calls_df = make_table_df(spark, "api_calls", summary_call, sleep_call)
    activities_df = make_table_df(spark, "activities")
    devices_df = make_table_df(spark, "devices")

    page = render_pages(
        build_health_reports(accounts_df, calls_df, activities_df, devices_df, TODAY)
    ).first()
    assert page.empty_sections == [
        "Today",
        "Last seven days",
        "Recent activities",
        "Devices",
    ]
    assert (
        ParsedPage(page.html).texts["dd"] == ["7.5 h", "0 h"]
        and "<script>" not in page.html
    )
