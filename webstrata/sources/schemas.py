"""DDL schemas for the input tables."""

DOMAIN_LIST = "root_domain string"
DOMAINS = "root_domain string, list_name string, added_at timestamp"
HEADERS = "array<struct<name: string, value: string>>"
RESPONSES = (
    "response_id bigint, crawl_date date, domain string, fetched_at timestamp, stored_at timestamp, "
    f"via_proxy boolean, elapsed_ms int, status int, error string, headers {HEADERS}, body string"
)
RENDERS = "render_id bigint, response_id bigint, rendered_at timestamp, error string, dom string"
REDIRECTS = "from_host string, to_host string, status int, seen_at timestamp"
KNOWN_STACKS = "domain string, technology string, checked_at timestamp"
SIGNATURES = "sig_id string, technology string, vector string, field string, needle string, confidence int"
SIGNATURE_EDITS = "edit_id bigint, edited_at timestamp, line string"
IMPLICATIONS = "technology string, implies string"
TECH_CATEGORIES = "technology string, category string"
SUFFIXES = "suffix string, kind string"
PAGE_ARCHIVE = "url string, html string"
PROFILES = "domain string, technologies array<string>"
SELECTORS = "rule_no int, selector string, technology string"
