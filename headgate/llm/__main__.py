from headgate.llm.cli import main

main()
