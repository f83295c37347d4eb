"""Questionnaire schema: source columns, target tables and respondent eligibility rules."""

from __future__ import annotations

from dataclasses import dataclass

MISSING = "NA"
ITEM_SEPARATOR = ";"
MAX_PAY_USD = 1_000_000
LATE_AFTER_HOURS = 168

# Sort key for the versions of a response: the row with the greatest key is the latest.
VERSION_ORDER = ("delivery_id", "line_no")
ROW_KEY = ("response_id", *VERSION_ORDER)

# Accepted answers for an attentive, employed, professional developer, in evaluation order.
ELIGIBILITY_RULES = {
    "attention_check": ("Apples",),
    "main_branch": ("I am a developer by profession",),
    "employment": (
        "Employed, full-time",
        "Employed, part-time",
        "Independent contractor, freelancer, or self-employed",
    ),
}

# Column name and CSV header of the response id and of every single-choice question.
ID_HEADER = "ResponseId"
SINGLE_ANSWERS = {
    "main_branch": "MainBranch",
    "attention_check": "Check",
    "age": "Age",
    "employment": "Employment",
    "remote_work": "RemoteWork",
    "ed_level": "EdLevel",
    "years_code": "YearsCode",
    "years_code_pro": "YearsCodePro",
    "dev_type": "DevType",
    "org_size": "OrgSize",
    "country": "Country",
    "currency": "Currency",
    "comp_total": "CompTotal",
    "ai_select": "AISelect",
    "ai_sent": "AISent",
    "ai_acc": "AIAcc",
    "ai_complex": "AIComplex",
    "ai_threat": "AIThreat",
    "ic_or_pm": "ICorPM",
    "work_exp": "WorkExp",
    "industry": "Industry",
}


@dataclass(frozen=True)
class ListQuestion:
    """A multi-select question: its source column and header, target tables and optional count column."""

    column: str
    header: str
    dimension: str
    bridge: str
    count_column: str | None = None


# Column, CSV header, dimension table, bridge table and count column of every multi-select question.
LIST_QUESTIONS = (
    ListQuestion("learn_code", "LearnCode", "LearnCode", "RespondentLearnCode"),
    ListQuestion(
        "language_worked",
        "LanguageHaveWorkedWith",
        "ProgrammingLanguage",
        "RespondentLanguage",
        "language_count",
    ),
    ListQuestion(
        "database_worked",
        "DatabaseHaveWorkedWith",
        "Database",
        "RespondentDatabase",
        "database_count",
    ),
    ListQuestion(
        "platform_worked",
        "PlatformHaveWorkedWith",
        "Cloud",
        "RespondentCloud",
        "cloud_count",
    ),
    ListQuestion(
        "webframe_worked",
        "WebframeHaveWorkedWith",
        "WebFramework",
        "RespondentWebFramework",
        "webframe_count",
    ),
    ListQuestion(
        "embedded_worked",
        "EmbeddedHaveWorkedWith",
        "EmbeddedSystem",
        "RespondentEmbeddedSystem",
        "embedded_count",
    ),
    ListQuestion(
        "misc_tech_worked",
        "MiscTechHaveWorkedWith",
        "MiscTech",
        "RespondentMiscTech",
        "misc_tech_count",
    ),
    ListQuestion(
        "tools_tech_worked",
        "ToolsTechHaveWorkedWith",
        "DevTool",
        "RespondentDevTool",
        "dev_tool_count",
    ),
    ListQuestion(
        "collab_tools_worked",
        "NEWCollabToolsHaveWorkedWith",
        "IDE",
        "RespondentIDE",
        "collab_tools_count",
    ),
    ListQuestion(
        "op_sys_professional",
        "OpSysProfessional use",
        "OS",
        "RespondentOS",
        "op_sys_count",
    ),
    ListQuestion(
        "ai_search_worked",
        "AISearchDevHaveWorkedWith",
        "AITool",
        "RespondentAITool",
        "ai_search_dev_count",
    ),
    ListQuestion(
        "ai_tool_using",
        "AIToolCurrently Using",
        "DevWorkflow",
        "RespondentAIDevWorkflowUsing",
    ),
    ListQuestion(
        "ai_tool_interested",
        "AIToolInterested in Using",
        "DevWorkflow",
        "RespondentAIDevWorkflowInterested",
    ),
    ListQuestion(
        "ai_tool_not_interested",
        "AIToolNot interested in Using",
        "DevWorkflow",
        "RespondentAIDevWorkflowNotInterested",
    ),
)

QUESTIONS = {question.column: question for question in LIST_QUESTIONS}
LANGUAGES = QUESTIONS["language_worked"]
LIST_COLUMNS = tuple(QUESTIONS)
COUNTED_QUESTIONS = tuple(
    question for question in LIST_QUESTIONS if question.count_column
)
COUNT_COLUMNS = tuple(question.count_column for question in COUNTED_QUESTIONS)
BRIDGE_NAMES = tuple(question.bridge for question in LIST_QUESTIONS)
DIMENSION_NAMES = tuple(
    dict.fromkeys(question.dimension for question in LIST_QUESTIONS)
)

REQUIRED_ANSWERS = (*SINGLE_ANSWERS, *LIST_COLUMNS)
REQUIRED_HEADERS = {
    "response_id": ID_HEADER,
    **SINGLE_ANSWERS,
    **{question.column: question.header for question in LIST_QUESTIONS},
}

# Answer columns that are not loaded into the warehouse. They are optional in an export.
UNUSED_ANSWERS = (
    "language_wanted",
    "database_wanted",
    "platform_wanted",
    "knowledge_1",
    "knowledge_2",
    "knowledge_3",
    "frustration",
    "survey_ease",
    "job_sat",
)

# The 14 bridges are stored as one unioned table, and so are the 12 dimensions.
BRIDGES = "Bridges"
DIMENSIONS = "Dimensions"
LINK_COLUMNS = ("bridge", "response_id", "option_id")

# The fact table and its columns, in schema order.
FACT_TABLE = "Respondent"
FACT_COLUMNS = (
    "response_id",
    "age",
    "employment",
    "remote_work",
    "ed_level",
    "years_code",
    "years_code_pro",
    "dev_type",
    "org_size",
    "country",
    "currency",
    "comp_total",
    *COUNT_COLUMNS,
    "ai_select",
    "ai_sent",
    "ai_acc",
    "ai_complex",
    "ai_threat",
    "ic_or_pm",
    "work_exp",
    "industry",
    "comp_total_usd",
)

# Maps fact and bridge columns to names in the style of the CSV headers.
HEADER_STYLE_NAMES = {
    **REQUIRED_HEADERS,
    "language_count": "LanguageCount",
    "database_count": "DatabaseCount",
    "cloud_count": "CloudCount",
    "webframe_count": "WebframeCount",
    "embedded_count": "EmbeddedCount",
    "misc_tech_count": "MiscTechCount",
    "dev_tool_count": "DevToolCount",
    "collab_tools_count": "CollabToolsCount",
    "op_sys_count": "OpSysCount",
    "ai_search_dev_count": "AISearchDevCount",
    "comp_total_usd": "CompTotal(USD)",
    "option_id": "id",
}
