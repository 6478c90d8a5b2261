FROM (VALUES
    ('Cloudflare', 'header', 'server', 'cloudflare'),
    ('Apache', 'header', 'server', 'apache'),
    ('Nginx', 'header', 'server', 'nginx'),
    ('LiteSpeed', 'header', 'server', 'litespeed'),
    ('PHP', 'header', 'x-powered-by', 'php'),
    ('PHP', 'link', '', '.php'),
    ('ASP.NET', 'link', '', '.aspx'),
    ('Classic ASP', 'link', '', '.asp'),
    ('ColdFusion', 'link', '', '.cfm'),
    ('JSP', 'link', '', '.jsp'),
    ('Perl/CGI', 'link', '', '.cgi'),
    ('YUI3', 'div', '', 'yui3-css-stamp'),
    ('WordPress', 'script', '', 'wordpress'),
    ('Yoast SEO', 'script', '', 'yoast'),
    ('Google Analytics', 'script', '', 'google-analytics'),
    ('Google Tag Manager', 'script', '', 'googletagmanager'),
    ('jQuery', 'script', '', 'jquery'),
    ('React', 'script', '', 'react'),
    ('Vue', 'script', '', 'vue'),
    ('UIkit', 'script', '', 'uikit'),
    ('Squarespace', 'script', '', 'squarespace'),
    ('UserWay', 'script', '', 'userway'),
    ('Json-LD', 'script', '', 'application/ld+json'),
    ('Swiper', 'script', '', 'swiper-bundle'),
    ('Akamai Bot Manager', 'script', '', 'akam'),
    ('Bootstrap', 'script', '', 'bootstrap.min.js'),
    ('Canva', 'script', '', '__canva_website_bootstrap__'),
    ('Shopify', 'script', '', 'cdn.shopify.com'),
    ('WordPress', 'generator', '', 'wordpress'),
    ('GoDaddy Website Builder', 'generator', '', 'go daddy website builder'),
    ('GoDaddy Website Builder', 'generator', '', 'starfield technologies')
) AS rules(technology, vector, field, needle)
