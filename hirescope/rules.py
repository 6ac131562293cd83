"""Domain rules of the job-market transform, kept as plain data.

Every model takes these as default arguments, so a team can change a rule
without touching the code that applies it.
"""

from __future__ import annotations

# Tag written into every cleaned posting row.
DATA_SOURCE = "linkedin_2023_2024"

# Title terms that mark a posting as a tech role. They are matched as plain,
# case-insensitive substrings of the title, so "react" also hits "Reactor".
TECH_INCLUDE_TERMS = (
    # web
    "frontend", "front-end", "front end", "react", "vue", "angular", "javascript",
    "typescript", "full stack", "fullstack", "web developer", "web engineer",
    "ui engineer", "ui developer", "email developer",
    # backend
    "backend engineer", "back-end engineer", "back end engineer",
    "backend developer", "back-end developer", "back end developer",
    # general
    "software engineer", "software developer",
    # infrastructure
    "devops", "cloud engineer", "cloud developer", "site reliability",
    "infrastructure engineer", "platform engineer",
    # languages
    "python developer", "python engineer", "dotnet", ".net developer", ".net engineer",
    "ruby", "php developer", "php engineer", "golang", "go developer",
    "scala developer", "kotlin developer", "flutter developer", "react native",
    # mobile
    "ios developer", "ios engineer", "android developer", "android engineer",
    "mobile developer", "mobile engineer",
    # data
    "data engineer", "database developer", "database engineer", "database administrator",
    # machine learning
    "machine learning engineer", "ml engineer", "ai engineer",
    # applications
    "application developer", "application engineer", "api developer", "api engineer",
    "salesforce developer", "salesforce engineer",
    # junior
    "junior developer", "junior engineer", "junior software",
    "associate developer", "associate engineer", "associate software",
)

# Title terms that veto the tech flag; exclusion wins over inclusion. The
# spaces in "java " and " java" are part of the terms.
TECH_EXCLUDE_TERMS = (
    "embedded", "firmware", "hardware", "java ", " java", "editor", "manager",
    "test", "qa", "sales", "mechanical", "electrical", "civil", "structural",
    "chemical", "manufacturing", "network",
)

# Raw experience label -> seniority category; any other label is UNKNOWN.
ENTRY_LEVEL = "Entry Level"
MID_LEVEL = "Mid Level"
SENIOR_LEVEL = "Senior Level"
UNKNOWN_LEVEL = "Unknown"
SENIORITY_BY_LABEL = {
    "Entry level": ENTRY_LEVEL,
    "Associate": ENTRY_LEVEL,
    "Internship": ENTRY_LEVEL,
    "Mid-Senior level": MID_LEVEL,
    "Director": SENIOR_LEVEL,
    "Executive": SENIOR_LEVEL,
}
SENIORITY_CATEGORIES = (ENTRY_LEVEL, MID_LEVEL, SENIOR_LEVEL, UNKNOWN_LEVEL)

# A posting with at least this many applicants is a possible ghost posting.
GHOST_MIN_APPLICANTS = 50
# The stricter reading also requires the posting to stay listed this long.
GHOST_MIN_DAYS_LISTED = 30
# Company marts drop companies with fewer rows than this.
MIN_COMPANY_POSTINGS = 2

# Source freshness limits for raw postings, in days (exclusive).
FRESHNESS_WARN_DAYS = 400
FRESHNESS_ERROR_DAYS = 500

# Survey answer that marks a professional developer.
PROFESSIONAL_BRANCH = "I am a developer by profession"
# Archive member that holds the survey answers.
SURVEY_MEMBER = "survey_results_public.csv"

# Title wording that signals a seniority, checked senior first.
SENIOR_TITLE_TERMS = ("senior", "sr.", "lead", "principal", "staff")
JUNIOR_TITLE_TERMS = ("junior", "intern", "entry level")

# Web frameworks compared between job titles and the survey: survey name and
# the lower-case title term.
FRAMEWORK_TITLE_TERMS = (
    ("React", "react"),
    ("Angular", "angular"),
    ("Vue.js", "vue"),
    ("Django", "django"),
    ("Flask", "flask"),
    ("Spring Boot", "spring boot"),
    ("Laravel", "laravel"),
    ("Ruby on Rails", "rails"),
)

# Listing-duration buckets: label, lowest and highest day (inclusive, None = open).
DAYS_LISTED_BUCKETS = (
    ("<0", None, -1),
    ("0-7", 0, 7),
    ("8-14", 8, 14),
    ("15-30", 15, 30),
    ("31-60", 31, 60),
    ("61-90", 61, 90),
    (">90", 91, None),
)

# Years of professional coding bands for the survey.
EXPERIENCE_BANDS = (
    ("0-2", 0, 2),
    ("3-5", 3, 5),
    ("6-10", 6, 10),
    ("11-20", 11, 20),
    ("21+", 21, None),
)

#: Years whose developer-survey archive must have been delivered.
SURVEY_YEARS = (2022, 2023, 2024)
