"""Built-in patterns and labels for user-agent families, in evaluation order.

``$1`` in a label refers to the pattern's first capture group. Specific products precede the engines
named in their user-agent strings, so Edge comes before Chrome and Chrome before Safari.
"""

from typing import NamedTuple


class AgentRule(NamedTuple):
    """A Java regular expression and the label assigned to user agents that contain a match."""

    pattern: str
    label: str


_ROBOT_WORD = r"(?:(?<!CU|Cu)(?:bot|Bot)|[Cc]rawler|[Ss]pider|[Ss]craper)\b"
_ROBOT_NAMES = (
    r"facebookexternalhit|Mediapartners-Google|Yahoo! Slurp|ia_archiver|BingPreview"
)
_CLIENT_NAME = r"\A(?!Mozilla/)([A-Za-z][\w.-]*+)/\d"
_ANDROID_MODEL = r"Android[ \d.]*+; (?:[a-z]{2}[-_][A-Za-z]{2}; )?+"

DEVICE_RULES = (
    AgentRule(rf"{_ROBOT_WORD}|{_ROBOT_NAMES}", "Spider"),
    AgentRule(r"(PlayStation \w+|Nintendo \w+|Xbox(?: One| Series \w)?)", "$1"),
    AgentRule(r"(AppleTV|Roku)", "$1"),
    AgentRule(r"CrKey", "Chromecast"),
    AgentRule(r"SMART-TV|SmartTV|HbbTV|Web0S", "Smart TV"),
    AgentRule(r"(Lumia \d+)", "$1"),
    AgentRule(r"Windows (?:Phone|CE|Mobile)", "Generic Smartphone"),
    AgentRule(r"iPod", "iPod"),
    AgentRule(r"iPad", "iPad"),
    AgentRule(r"iPhone", "iPhone"),
    AgentRule(r"Kindle|\bSilk/|; KF[A-Z]{2,4}\b", "Kindle"),
    AgentRule(r"\b((?:SM|GT|SCH|SGH)-[A-Z0-9]+)", "Samsung $1"),
    AgentRule(r"\b((?:Redmi|POCO|Mi) [\w ]+?)(?: Build|[;)])", "XiaoMi $1"),
    AgentRule(r"\bHUAWEI[ _]?([\w-]+)", "Huawei $1"),
    AgentRule(r"\bONEPLUS (\w+)", "OnePlus $1"),
    AgentRule(r"\bL[GM]-([A-Z0-9]+)", "LG $1"),
    AgentRule(r"\b(Nokia|BlackBerry) ?(\w[\w.-]*)", "$1 $2"),
    AgentRule(r"\bBB10\b", "BlackBerry Touch"),
    AgentRule(
        rf"{_ANDROID_MODEL}(?!Mobile|Tablet|rv:|wv\b|K\))([^;)]+?)(?: Build|[;)])", "$1"
    ),
    AgentRule(r"Android[^)]*Tablet", "Generic Tablet"),
    AgentRule(r"Android|Symbian|Opera M(?:ini|obi)", "Generic Smartphone"),
    AgentRule(r"KAIOS|MIDP|J2ME", "Generic Feature Phone"),
    AgentRule(r"Macintosh", "Mac"),
)

OS_RULES = (
    AgentRule(r"(Windows Phone|Windows Mobile)", "$1"),
    AgentRule(r"AppleTV|tvOS", "tvOS"),
    AgentRule(r"iPod|iPad|iPhone", "iOS"),
    AgentRule(r"KAIOS", "KaiOS"),
    AgentRule(r"(HarmonyOS|Tizen)", "$1"),
    AgentRule(r"Android", "Android"),
    AgentRule(r"Windows|Win(?:32|64|NT)", "Windows"),
    AgentRule(r"\bCrOS\b", "Chrome OS"),
    AgentRule(r"Mac OS X|Macintosh", "Mac OS X"),
    AgentRule(r"BlackBerry|\bBB10\b", "BlackBerry OS"),
    AgentRule(r"Symbian|Series ?60", "Symbian OS"),
    AgentRule(r"Web0S|webOS", "webOS"),
    AgentRule(
        r"(Ubuntu|Fedora|Debian|Linux Mint|CentOS|Red Hat|openSUSE|Gentoo)", "$1"
    ),
    AgentRule(r"(FreeBSD|OpenBSD|NetBSD)", "$1"),
    AgentRule(r"SunOS", "Solaris"),
    AgentRule(r"\b[Ll]inux\b", "Linux"),
)

BROWSER_RULES = (
    AgentRule(rf"({_ROBOT_NAMES})", "$1"),
    AgentRule(rf"(?<![\w./-])([\w-]*{_ROBOT_WORD})(?!\.)", "$1"),
    AgentRule(r"FBAN|FBAV|FB_IAB", "Facebook"),
    AgentRule(
        r"\b(Instagram|Snapchat|Pinterest|WhatsApp|Electron|Thunderbird)\b", "$1"
    ),
    AgentRule(r"MicroMessenger", "WeChat"),
    AgentRule(r"\bGSA/", "Google"),
    AgentRule(r"Edg(?:A|iOS)/|Windows Phone.*Edge/", "Edge Mobile"),
    AgentRule(r"Edge?/", "Edge"),
    AgentRule(r"Opera Mini|OPiOS", "Opera Mini"),
    AgentRule(r"Opera Mobi|Mobile Safari\S* OPR/", "Opera Mobile"),
    AgentRule(r"Opera|\bOPR/", "Opera"),
    AgentRule(r"SamsungBrowser", "Samsung Internet"),
    AgentRule(r"UC ?Browser", "UC Browser"),
    AgentRule(r"YaBrowser", "Yandex Browser"),
    AgentRule(r"\bSilk/", "Amazon Silk"),
    AgentRule(
        r"(MiuiBrowser|HuaweiBrowser|QQBrowser|DuckDuckGo|Vivaldi|Brave|Whale)", "$1"
    ),
    AgentRule(r"(SeaMonkey|PaleMoon|Waterfox|Konqueror|Epiphany|Chromium)", "$1"),
    AgentRule(r"(HeadlessChrome|PhantomJS)", "$1"),
    AgentRule(r"CriOS", "Chrome Mobile iOS"),
    AgentRule(r"FxiOS", "Firefox iOS"),
    AgentRule(r"IEMobile", "IE Mobile"),
    AgentRule(r"MSIE|Trident", "IE"),
    AgentRule(r"(?:Mobile|Tablet);.*Firefox", "Firefox Mobile"),
    AgentRule(r"Firefox", "Firefox"),
    AgentRule(r"; wv\)|Version/[\d.]+ Chrome/", "Chrome Mobile WebView"),
    AgentRule(r"Chrome/[\d.]+ Mobile", "Chrome Mobile"),
    AgentRule(r"Chrome", "Chrome"),
    AgentRule(r"Android.*Safari", "Android"),
    AgentRule(r"BlackBerry|\bBB10\b", "BlackBerry WebKit"),
    AgentRule(r"(?:iPod|iPad|iPhone).*Safari", "Mobile Safari"),
    AgentRule(r"(?:iPod|iPad|iPhone).*AppleWebKit", "Mobile Safari UI/WKWebView"),
    AgentRule(r"Safari", "Safari"),
    AgentRule(r"python-requests", "Python Requests"),
    AgentRule(_CLIENT_NAME, "$1"),
)

BUILT_IN_RULES = {
    "device_family": DEVICE_RULES,
    "os_family": OS_RULES,
    "browser_family": BROWSER_RULES,
}
