SELECT * FROM (VALUES
    ('learn_code', 'LearnCode', 'RespondentLearnCode', NULL),
    ('language_worked', 'ProgrammingLanguage', 'RespondentLanguage', 'language_count'),
    ('database_worked', 'Database', 'RespondentDatabase', 'database_count'),
    ('platform_worked', 'Cloud', 'RespondentCloud', 'cloud_count'),
    ('webframe_worked', 'WebFramework', 'RespondentWebFramework', 'webframe_count'),
    ('embedded_worked', 'EmbeddedSystem', 'RespondentEmbeddedSystem', 'embedded_count'),
    ('misc_tech_worked', 'MiscTech', 'RespondentMiscTech', 'misc_tech_count'),
    ('tools_tech_worked', 'DevTool', 'RespondentDevTool', 'dev_tool_count'),
    ('collab_tools_worked', 'IDE', 'RespondentIDE', 'collab_tools_count'),
    ('op_sys_professional', 'OS', 'RespondentOS', 'op_sys_count'),
    ('ai_search_worked', 'AITool', 'RespondentAITool', 'ai_search_dev_count'),
    ('ai_tool_using', 'DevWorkflow', 'RespondentAIDevWorkflowUsing', NULL),
    ('ai_tool_interested', 'DevWorkflow', 'RespondentAIDevWorkflowInterested', NULL),
    ('ai_tool_not_interested', 'DevWorkflow', 'RespondentAIDevWorkflowNotInterested', NULL)
) AS questions (column_name, dimension, bridge, count_column)
