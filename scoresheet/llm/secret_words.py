"""Keyword lists used to compute the secret scan's features."""

# Credential prefixes of well-known providers: cloud access keys, code hosting and chat
# tokens, payment and API keys, and JWTs.
PROVIDER_KEY_PATTERN = (
    r"(?:AKIA|ASIA)[A-Z0-9]{16}\b|AIza[\w-]{35}|gh[opsru]_|github_pat_|glpat-|xox[abprs]-"
    r"|[sr]k_live_|sk-[\w-]{20}|eyJ[\w-]{8}"
)

# Identifier keywords that indicate a credential, and those that indicate a false positive.
SECRET_NAMES = (
    "apikey auth authorization bearer credential key pass passphrase passwd password pwd secret "
    "token"
).split()
HARMLESS_NAMES = (
    "account build card checksum color commit date digest etag hash id integrity isbn md name "
    "number order revision serial sha time title trace url uuid version"
).split()

# Keywords in the surrounding text or file path that distinguish real values from examples.
PLACEHOLDER_WORDS = "dummy example fake placeholder replace sample".split()
SAMPLE_PATHS = "doc example fixture lock mock readme sample test vendor".split()
SETTINGS_PATHS = "config credential deploy env prod secret setting".split()

# Common words from code and documentation that appear in identifiers and placeholders.
DICTIONARY = (
    "access account action address admin api application array auth base buffer build cache call "
    "change check class client code config connect content context control count create data "
    "default delete disabled document dummy element enabled enter environ error event example "
    "factory false field file filter find format from function get group handle header here hidden "
    "host image index info input insert instance item key length list load local manager message "
    "method model module name none null number object option output page param parse password "
    "path placeholder process property provider query read redacted remove replace request "
    "required resource response result sample secret server service session set size source start "
    "state status stream string system table test text time token true type undefined update user "
    "util value version view window with write your"
).split()
