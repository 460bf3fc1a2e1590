"""Site knowledge of the back office, kept as data.

Everything that describes the site rather than the computation lives here: URL templates,
content rules, secret patterns, field aliases and CSS-like selectors.  Jobs take these values as
defaults, so another deployment of the back office only needs a different rule set.
"""

from __future__ import annotations

SITE_BASE = "https://bo.example.test"

# Tab pages of a sale: (page type, URL path under the site base); the view page comes first.
TAB_PATHS = [
    ("view", "/digi/com/cto/view?nr={nr}"),
    ("logistic", "/digi/com/cto/viewLogistic?nr={nr}"),
    ("payment", "/digi/com/cto/viewPayment?nr={nr}"),
    ("infos", "/digi/com/cto/viewInfos?nr={nr}"),
    ("orders", "/digi/com/cto/viewOrders?nr={nr}"),
]
PAGE_TYPE_ORDER = [t for t, _ in TAB_PATHS]

# Detail modal URL templates (debit request, transaction).
REQUEST_MODAL_PATH = "/digi/com/gocardless/viewPaymentRequestInfos?spaceSelect=1&nr={nr}"
TRANSACTION_MODAL_PATH = "/digi/cfg/modal/ajax/viewTransaction?nr={nr}"

# URL substring -> page type, tested in this order, case-sensitive; modals first because
# viewPaymentRequestInfos also contains viewPayment.
PAGE_ROUTES = [
    ("viewPaymentRequestInfos", "payment_request_modal"),
    ("viewTransaction", "transaction_modal"),
    ("viewLogistic", "logistic"),
    ("viewPayment", "payment"),
    ("viewInfos", "infos"),
    ("viewOrders", "orders"),
]
DEFAULT_PAGE_TYPE = "view"

# Rental gate: the three content rules, in order (Java regex flags: i case, U Unicode, d only \n ends a line).
GATE_H5 = "<h5>location de véhicule</h5>"
GATE_H5_TEXT = "<h5>Location de véhicule</h5>"
GATE_WORDS = r"(?iU)location\s+de\s+véhicule"
GATE_TYPE = r"(?iUd)type de vente.*location[_-]?subscription"

# Double-session popup phrases (a page is the popup when at least two occur), each after a text that it needs.
POPUP_PATTERNS = [
    ("double session", r"double session"),
    ("deuxième session", r"deuxième session.*active"),
    ("session en trop", r"session en trop"),
    ("quittez et reconnectez", r"quittez et reconnectez"),
    ("fermer la session", r"fermer la session"),
]
POPUP_MIN_HITS = 2

# Login page: strong patterns (any one), each after a text that it needs; weak phrases (at least two).
LOGIN_STRONG_PATTERNS = [
    ("connexion", r"<title[^>]*>.*connexion.*</title>"),
    ("se connecter", r"<h1[^>]*>.*se connecter.*</h1>"),
    ("connexion", r"<h2[^>]*>.*connexion.*</h2>"),
    ("username", r"name=[\"']username[\"']"),
    ("password", r"name=[\"']password[\"']"),
    ("login", r"id=[\"']login[\"']"),
    ("login", r"class=[\"'][^\"']*login[^\"']*[\"']"),
]
LOGIN_WEAK_PHRASES = ["se connecter", "connexion", "identifiant", "mot de passe"]
LOGIN_URL_WORDS = ["login", "connexion"]

# Session cookie whose value is a secret.
SESSION_COOKIE = "BOSESSID"

# Text redaction: (kind, pattern, replacement), applied in this order, ignoring case.
REDACT_RULES = [
    ("websocket", r"digiSuiteVars\.websocketAuthToken\s*[:=]\s*[\"']([^\"']+)[\"']",
     'digiSuiteVars.websocketAuthToken = "[REDACTED]"'),
    ("gmkey", r"gmKey[\"']?\s*[:=]\s*[\"']([^\"']+)[\"']", 'gmKey = "[REDACTED]"'),
    ("access_token", r"access_token[\"']?\s*[:=]\s*[\"']([^\"']+)[\"']", 'access_token = "[REDACTED]"'),
    ("refresh_token", r"refresh_token[\"']?\s*[:=]\s*[\"']([^\"']+)[\"']", 'refresh_token = "[REDACTED]"'),
    ("bearer", r"Authorization[\"']?\s*[:=]\s*[\"']Bearer\s+([^\"']+)[\"']", 'Authorization = "Bearer [REDACTED]"'),
    ("cookie", SESSION_COOKIE + r"=([^;,\s]+)", SESSION_COOKIE + "=[REDACTED]"),
]

# The lower-case word without which a rule of each kind rewrites nothing.
REDACT_WORDS = {"websocket": "websocketauthtoken", "gmkey": "gmkey", "access_token": "access_token", "refresh_token": "refresh_token",
                "bearer": "authorization", "cookie": SESSION_COOKIE.lower()}

# Secret kinds counted by the audit (websocket matched without the digiSuiteVars prefix).
SECRET_SCAN_RULES = [
    ("websocket", r"websocketAuthToken\s*[:=]\s*[\"']([^\"']+)[\"']"),
    ("gmkey", r"gmKey[\"']?\s*[:=]\s*[\"']([^\"']+)[\"']"),
    ("access_token", r"access_token[\"']?\s*[:=]\s*[\"']([^\"']+)[\"']"),
    ("refresh_token", r"refresh_token[\"']?\s*[:=]\s*[\"']([^\"']+)[\"']"),
    ("bearer", r"Authorization[\"']?\s*[:=]\s*[\"']Bearer\s+([^\"']+)[\"']"),
    ("cookie", SESSION_COOKIE + r"=([^;,\s]+)"),
]

# JSON keys whose values are secrets, compared lower-cased.
SECRET_KEYS = ["gmkey", "gm_key", "websocketauthtoken", "access_token", "refresh_token"]
REDACTED = "[REDACTED]"
MASKED = "[MASKED]"

# Error classes by lower-cased message: (class, substrings), first match wins.
ERROR_CLASSES = [
    ("auth_error", ["auth", "login"]),
    ("fetch_error", ["fetch", "http"]),
    ("parse_error", ["parse"]),
]
DEFAULT_ERROR_CLASS = "processing_error"

RETRYABLE_STATUS = [429, 500, 502, 503, 504]

# Basket: standard column -> aliases, the first alias present wins.
BASKET_ALIASES = [
    ("name", ["name", "nom", "label", "libelle"]),
    ("ref", ["ref", "reference", "code", "sku"]),
    ("price", ["price", "prix", "amount", "montant"]),
    ("qtty", ["qtty", "quantity", "qty", "quantite"]),
    ("tax", ["tax", "tva", "vat"]),
    ("rate", ["rate", "taux", "tax_rate"]),
    ("subscription", ["subscription", "abonnement"]),
    ("sub_start", ["sub_start", "subscription_start", "debut_abonnement"]),
    ("total", ["total", "total_ht", "total_ttc"]),
]
BASKET_NUMERIC = ["price", "qtty", "tax", "rate", "total"]

# Keys that make an embedded JSON table a payment table (any of them in its first row).
PAYMENT_TABLE_KEYS = ["nr", "ordernr", "mandatnr", "paymentid", "transactionnr", "tocollect", "requestsent",
                      "bref", "state", "paymentmethodnr", "date", "amount", "num", "billnr"]
REQUEST_KEYS = ["mandatnr", "paymentid", "transactionnr", "tocollect", "requestsent", "bref", "state"]
TRANSACTION_KEYS = ["paymentmethodnr", "date", "amount", "num"]

# Link classification on the lower-cased canonical URL: (type, substrings), first hit wins.
LINK_TYPES = [
    ("tab", ["/cto/view", "/cto/viewpayment", "/cto/viewlogistic"]),
    ("contact", ["/ct/view", "/crm/ct"]),
    ("vehicle", ["/vehicles/view", "/mod-ep/vehicles"]),
    ("biz", ["/biz/view", "/com/biz"]),
]
LINK_DOC_SUFFIXES = [".pdf", ".doc", ".docx", ".xls", ".xlsx"]
LINK_DANGEROUS_WORDS = ["logout", "quit", "del"]
LINK_TYPE_NAMES = ["tab", "contact", "vehicle", "biz", "doc", "dangerous", "other"]
LINK_SCOPES = [("digi", ["/digi/"]), ("com", ["/com/"]), ("crm", ["/crm/"]), ("help", ["/help/", "/doc/"])]
DANGEROUS_ACTIONS = ["logout", "quit=1", "/del", "xact:'del'", "action=delete", "destroy", "remove"]
HEAVY_SUFFIXES = [".pdf", ".zip", ".tar", ".gz", ".rar"]
LINK_CAP = 200

# Logistics document links: keywords in href or text, then the class of the document.
LOGISTIC_DOC_WORDS = [".pdf", "document", "bl", "bon-livraison", "tracking", "suivi", "expedition"]
LOGISTIC_DOC_TYPES = [("bl", ["bl", "bon-livraison"]), ("tracking", ["tracking", "suivi"]), ("pdf", [".pdf"])]

# Template variables searched inside {{...}}, longer names first at the same position.
TEMPLATE_NAMES = ["totaltax", "totalprice", "shippingprice", "total", "price", "tax"]
SCRIPT_TOTALS = [
    ("totaltax", "data-total-tax", ["totaltax", "totalTax", "total_tax"]),
    ("totalprice", "data-total-price", ["totalprice", "totalPrice", "total_price"]),
    ("shippingprice", "data-shipping-price", ["shippingprice", "shippingPrice", "shipping_price", "port"]),
]

MAX_HTML_BYTES = 1_500_000
SNIPPET_MAX_BYTES = 3000
ERROR_MESSAGE_MAX = 1000
PROGRESS_ERROR_MAX = 500
