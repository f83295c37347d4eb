SELECT * FROM (VALUES
    ('response_id', 'ResponseId'), ('main_branch', 'MainBranch'), ('attention_check', 'Check'), ('age', 'Age'),
    ('employment', 'Employment'), ('remote_work', 'RemoteWork'), ('ed_level', 'EdLevel'),
    ('years_code', 'YearsCode'), ('years_code_pro', 'YearsCodePro'), ('dev_type', 'DevType'),
    ('org_size', 'OrgSize'), ('country', 'Country'), ('currency', 'Currency'), ('comp_total', 'CompTotal'),
    ('ai_select', 'AISelect'), ('ai_sent', 'AISent'), ('ai_acc', 'AIAcc'), ('ai_complex', 'AIComplex'),
    ('ai_threat', 'AIThreat'), ('ic_or_pm', 'ICorPM'), ('work_exp', 'WorkExp'), ('industry', 'Industry'),
    ('learn_code', 'LearnCode'), ('language_worked', 'LanguageHaveWorkedWith'),
    ('database_worked', 'DatabaseHaveWorkedWith'), ('platform_worked', 'PlatformHaveWorkedWith'),
    ('webframe_worked', 'WebframeHaveWorkedWith'), ('embedded_worked', 'EmbeddedHaveWorkedWith'),
    ('misc_tech_worked', 'MiscTechHaveWorkedWith'), ('tools_tech_worked', 'ToolsTechHaveWorkedWith'),
    ('collab_tools_worked', 'NEWCollabToolsHaveWorkedWith'), ('op_sys_professional', 'OpSysProfessional use'),
    ('ai_search_worked', 'AISearchDevHaveWorkedWith'), ('ai_tool_using', 'AIToolCurrently Using'),
    ('ai_tool_interested', 'AIToolInterested in Using'), ('ai_tool_not_interested', 'AIToolNot interested in Using')
) AS headers (column_name, header_name)
