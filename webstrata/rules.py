"""The built-in detection rules."""

from typing import NamedTuple

VECTORS = ("header", "link", "div", "script", "generator")


class Rule(NamedTuple):
    """A rule that detects ``technology`` when a lowercased value of ``vector`` contains the substring ``needle``."""

    technology: str
    vector: str
    needle: str
    field: str = ""
    """The name of the header to search, for header rules."""


# Each rule gives a technology, the vector to search and the literal substring to match.
BUILT_IN_RULES = (
    Rule("Cloudflare", "header", "cloudflare", field="server"),
    Rule("Apache", "header", "apache", field="server"),
    Rule("Nginx", "header", "nginx", field="server"),
    Rule("LiteSpeed", "header", "litespeed", field="server"),
    Rule("PHP", "header", "php", field="x-powered-by"),
    Rule("PHP", "link", ".php"),
    Rule("ASP.NET", "link", ".aspx"),
    Rule("Classic ASP", "link", ".asp"),
    Rule("ColdFusion", "link", ".cfm"),
    Rule("JSP", "link", ".jsp"),
    Rule("Perl/CGI", "link", ".cgi"),
    Rule("YUI3", "div", "yui3-css-stamp"),
    Rule("WordPress", "script", "wordpress"),
    Rule("Yoast SEO", "script", "yoast"),
    Rule("Google Analytics", "script", "google-analytics"),
    Rule("Google Tag Manager", "script", "googletagmanager"),
    Rule("jQuery", "script", "jquery"),
    Rule("React", "script", "react"),
    Rule("Vue", "script", "vue"),
    Rule("UIkit", "script", "uikit"),
    Rule("Squarespace", "script", "squarespace"),
    Rule("UserWay", "script", "userway"),
    Rule("Json-LD", "script", "application/ld+json"),
    Rule("Swiper", "script", "swiper-bundle"),
    Rule("Akamai Bot Manager", "script", "akam"),
    Rule("Bootstrap", "script", "bootstrap.min.js"),
    Rule("Canva", "script", "__canva_website_bootstrap__"),
    Rule("Shopify", "script", "cdn.shopify.com"),
    Rule("WordPress", "generator", "wordpress"),
    Rule("GoDaddy Website Builder", "generator", "go daddy website builder"),
    Rule("GoDaddy Website Builder", "generator", "starfield technologies"),
)
BUILT_IN_TECHNOLOGIES = tuple(sorted({rule.technology for rule in BUILT_IN_RULES}))

# Default (technology, implies) pairs. Used only when implications are requested and the caller provides none.
BUILT_IN_IMPLICATIONS = (("Yoast SEO", "WordPress"),)

# CSS attribute selector rules, as (rule ID, selector, technology).
BUILT_IN_SELECTORS = (
    (1, 'script[src*="jquery"]', "jQuery"),
    (2, 'script[src*="react"]', "React"),
    (3, "[data-react-slot]", "React"),
    (4, 'script[type="application/ld+json"]', "Json-LD"),
    (5, 'meta[name="generator"][content^="WordPress"]', "WordPress"),
    (6, 'form[action$=".cfm"]', "ColdFusion"),
    (7, 'link[href^="/"][href$=".php"]', "PHP"),
    (8, '[id="yui3-css-stamp"]', "YUI3"),
)
